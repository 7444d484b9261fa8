-- uses: messages, loads, sales
WITH streamed AS (
    SELECT full_date AS sale_date, *, (final_amount * 100)::hugeint AS cents
    FROM streamed_orders JOIN dim_time ON full_date = ordered_at::date
)
SELECT sale_date, category, region, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (is_returned) AS returned_orders
FROM (FROM aggregated_orders UNION ALL BY NAME FROM streamed)
WHERE sale_date IN (SELECT sale_date FROM streamed)
GROUP BY ALL
