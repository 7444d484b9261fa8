-- uses: sales
SELECT sale_date, count(*) AS total_orders, count(*) FILTER (delay > 0) AS missed_orders,
    coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue,
    coalesce(sum(final_amount) FILTER (delay > 0), 0)::decimal(20,2) AS missed_revenue,
    (max(delay) FILTER (delay > 0))::int AS max_delay_days
FROM (SELECT *, ingested_at::date - sale_date AS delay FROM aggregated_orders) GROUP BY ALL
