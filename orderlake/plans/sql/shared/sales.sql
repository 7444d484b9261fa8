-- Every order with its dimensions, and the daily aggregate. Means are rounded in whole cents.
wide_orders AS (
    SELECT f.*, t.full_date AS sale_date, p.category, p.brand, l.region, l.country,
        p.product_id IS NOT NULL AS has_product, l.location_id IS NOT NULL AS has_location,
        (f.final_amount * 100)::hugeint AS cents
    FROM fact_orders f
    LEFT JOIN dim_time t ON f.time_id = t.time_id
    LEFT JOIN dim_products p ON f.product_id = p.product_id
    LEFT JOIN dim_locations l ON f.location_id = l.location_id
),
dated_orders AS (FROM wide_orders WHERE has_product AND sale_date IS NOT NULL),
aggregated_orders AS (FROM dated_orders WHERE has_location),
daily_sales AS (
    SELECT sale_date, category, region, count(*) AS total_orders,
        sum(final_amount)::decimal(20,2) AS total_revenue,
        sum(profit)::decimal(20,2) AS total_profit,
        ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
        count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
        count(*) FILTER (is_returned) AS returned_orders
    FROM aggregated_orders GROUP BY ALL
)
