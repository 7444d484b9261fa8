-- uses: sales
SELECT membership_tier, count(DISTINCT c.customer_id) AS customers,
    count(DISTINCT o.customer_id) AS buyers, count(order_id) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value
FROM dim_customers c LEFT JOIN wide_orders o ON c.customer_id = o.customer_id GROUP BY ALL
