-- uses: messages, sales
WITH latest_products AS (
    SELECT DISTINCT ON (product_uuid) product_id, true AS is_sent, m.category AS sent_category
    FROM product_feed m JOIN dim_products USING (product_uuid) ORDER BY seq DESC
),
maintained AS (
    SELECT o.* REPLACE (
            if(is_sent, sent_category, category) AS category,
            coalesce(status, order_status) AS order_status
        ),
        o.category AS old_category, o.order_status AS old_status
    FROM aggregated_orders o
    LEFT JOIN latest_products USING (product_id) LEFT JOIN latest_deliveries USING (order_uuid)
),
restated_days AS (
    SELECT sale_date FROM maintained
    WHERE category IS DISTINCT FROM old_category OR order_status IS DISTINCT FROM old_status
),
maintained_sales AS (
    SELECT sale_date, category, region, count(*) AS total_orders,
        sum(final_amount)::decimal(20,2) AS total_revenue,
        sum(profit)::decimal(20,2) AS total_profit,
        ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
        count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
        count(*) FILTER (is_returned) AS returned_orders
    FROM maintained GROUP BY ALL
)
SELECT m.*, coalesce(was.total_orders, 0) AS previous_orders,
    coalesce(was.cancelled_orders, 0) AS previous_cancelled,
    m.sale_date IN (FROM restated_days) AS restated
FROM maintained_sales m LEFT JOIN daily_sales was ON m.sale_date = was.sale_date
    AND m.category IS NOT DISTINCT FROM was.category AND m.region IS NOT DISTINCT FROM was.region
