-- uses: sales
WITH periods AS (
    SELECT grain, date_trunc(grain, sale_date)::date AS period_start, category,
        count(*) AS total_orders, coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue,
        coalesce(sum(profit), 0)::decimal(20,2) AS total_profit
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM dated_orders)
    GROUP BY ALL
)
SELECT p.*, q.total_revenue AS previous_revenue,
    (p.total_revenue - q.total_revenue) / nullif(q.total_revenue, 0) AS growth
FROM periods p LEFT JOIN periods q ON q.grain = p.grain
    AND q.category IS NOT DISTINCT FROM p.category
    AND q.period_start + ('1 ' || q.grain)::interval = p.period_start
