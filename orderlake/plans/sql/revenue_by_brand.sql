-- uses: sales
SELECT category, brand, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit,
    ((sum(cents) * 1_000_000_000_000_000 // count(cents)) * 0.00000000000000001)::decimal(26,16)
        AS avg_order_value,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
    count(*) FILTER (is_returned) AS returned
FROM wide_orders WHERE has_product GROUP BY ALL
