SELECT order_status, count(*) AS total_orders, sum(final_amount)::decimal(20,2) AS total_revenue,
    count(*) FILTER (is_returned) AS returned_orders,
    count(*) / sum(count(*)) OVER () AS order_share
FROM fact_orders GROUP BY order_status
