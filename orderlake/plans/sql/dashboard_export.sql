-- uses: sales
SELECT dataset, row_count, revenue::decimal(20,2) AS total_revenue FROM (
    SELECT 'Orders' AS dataset, count(*) AS row_count, sum(final_amount) AS revenue FROM fact_orders
    UNION ALL
    SELECT 'Daily_Sales', count(*), sum(total_revenue) FROM daily_sales
    UNION ALL
    SELECT 'Revenue_Category', count(DISTINCT (category, brand)), sum(final_amount)
    FROM wide_orders WHERE has_product
    UNION ALL
    SELECT 'Customers', count(DISTINCT customer_id), sum(final_amount)
    FROM fact_orders JOIN dim_customers USING (customer_id)
)
