-- uses: messages, loads
SELECT order_uuid, partition_no, offset_no, sent_at, customer_uuid, product_uuid, final_amount,
    resolvable_at
FROM backlog_orders ANTI JOIN streamed_orders USING (order_uuid)
