SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_locations', count(*) FROM dim_locations
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'agg_daily_sales', 0
UNION ALL SELECT 'dim_time', count(*) FROM (
    SELECT full_date FROM dim_time
    UNION FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY)
)
