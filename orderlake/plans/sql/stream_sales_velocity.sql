WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ingested_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM fact_orders JOIN dim_products USING (product_id) WHERE ingested_at IS NOT NULL
)
SELECT window_start, category, count(*) AS total_orders,
    coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders
FROM placed GROUP BY ALL
