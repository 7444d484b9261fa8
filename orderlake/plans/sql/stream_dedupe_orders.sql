-- uses: messages
SELECT order_uuid, partition_no, offset_no, sent_at, order_status, final_amount, ordered_at
FROM first_orders ANTI JOIN fact_orders USING (order_uuid)
