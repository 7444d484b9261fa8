-- uses: drafts
SELECT order_uuid AS msg_key, order_uuid, customer_uuid, product_uuid, quantity, unit_price,
    total_amount::decimal(10,2) AS total_amount, discount_pct,
    final_amount::decimal(10,2) AS final_amount, profit::decimal(10,2) AS profit, order_status,
    payment_method, delivery_days, is_returned, region, city, country, ordered_at, shipped_at,
    delivered_at
FROM (SELECT DISTINCT * FROM completed_drafts) d JOIN dim_customers USING (customer_uuid)
WHERE product_id IS NOT NULL
    AND greatest(abs(d.total_amount), abs(d.final_amount), abs(d.profit), 0) < 100_000_000
