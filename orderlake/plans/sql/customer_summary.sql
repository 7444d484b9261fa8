-- uses: sales
SELECT customer_uuid, full_name, membership_tier, c.country, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
    min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM wide_orders JOIN dim_customers c USING (customer_id) GROUP BY ALL
