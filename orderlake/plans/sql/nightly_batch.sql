-- uses: sales
WITH reported AS (
    SELECT 'daily' AS report, * FROM aggregated_orders WHERE sale_date = DATE '2026-04-04'
    UNION ALL BY NAME
    SELECT 'category' AS report, * EXCLUDE (region) FROM wide_orders WHERE has_product
    UNION ALL BY NAME
    SELECT 'health' AS report, * EXCLUDE (category, region) FROM wide_orders
)
SELECT report, category, region, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (is_returned) AS returned_orders,
    if(report = 'health', count(*) FILTER (order_status = 'DELIVERED'), NULL) AS delivered_orders
FROM reported
WHERE NOT EXISTS (FROM fact_orders WHERE order_uuid IS NULL OR final_amount < 0)
GROUP BY report, category, region
