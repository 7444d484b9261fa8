-- uses: messages, loads
SELECT partition_no, offset_no, order_uuid,
    if(customer_seq IS NULL, 'unknown_customer', 'unknown_product') AS reason,
    if(customer_seq IS NULL, customer_uuid, product_uuid) AS missing_key, final_amount
FROM resolved_orders WHERE customer_seq IS NULL OR product_seq IS NULL
