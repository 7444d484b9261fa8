WITH monthly AS (
    SELECT date_trunc('month', full_date)::date AS month_start, category, product_id, product_name,
        count(*) AS total_orders, coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue
    FROM fact_orders JOIN dim_time USING (time_id) JOIN dim_products USING (product_id) GROUP BY ALL
)
SELECT month_start, category,
    row_number() OVER (
        PARTITION BY month_start, category ORDER BY total_revenue DESC, product_id
    )::int AS rank_no,
    product_id, product_name, total_orders, total_revenue
FROM monthly QUALIFY rank_no <= 10
