-- uses: sales
SELECT count(*) AS total_orders, sum(final_amount)::decimal(20,2) AS total_revenue,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
    sum(if(order_status = 'DELIVERED', 1, 0))::bigint AS delivered,
    sum(if(order_status = 'CANCELLED', 1, 0))::bigint AS cancelled,
    sum(if(is_returned, 1, 0))::bigint AS returned
FROM wide_orders
