-- uses: messages, loads
SELECT order_uuid, customer_uuid, product_uuid, time_id, city, country, region, quantity,
    unit_price,
    total_amount, discount_pct, final_amount, profit, order_status, payment_method, delivery_days,
    is_returned, ordered_at, shipped_at, delivered_at, TIMESTAMP '2026-04-19' AS ingested_at
FROM backlog_orders LEFT JOIN dim_time ON full_date = ordered_at::date
