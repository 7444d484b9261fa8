-- uses: messages, loads
SELECT order_uuid, customer_uuid, membership_tier, product_uuid, category, region,
    full_date AS sale_date, ordered_at, final_amount, order_status, is_returned
FROM streamed_orders LEFT JOIN dim_time ON full_date = ordered_at::date
