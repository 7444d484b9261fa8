-- uses: sales
SELECT if(age BETWEEN 13 AND 110, age // 10 * 10, NULL) AS age_from, gender,
    count(DISTINCT customer_id) AS buyers, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value
FROM wide_orders JOIN dim_customers USING (customer_id) GROUP BY ALL
