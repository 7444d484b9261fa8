-- uses: sales
SELECT date_trunc('month', sale_date)::date AS month_start, payment_method,
    count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 10 // count(cents)) * 0.001)::decimal(10,2) AS avg_order_value,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (is_returned) AS returned_orders,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS order_share
FROM wide_orders WHERE sale_date IS NOT NULL GROUP BY month_start, payment_method
