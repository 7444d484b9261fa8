-- uses: messages
SELECT order_uuid, customer_uuid, final_amount, sent_at, sent_at + INTERVAL 48 HOUR AS deadline
FROM first_orders o
WHERE order_status IS DISTINCT FROM 'CANCELLED'
    AND deadline < (SELECT max(sent_at) FROM topic_messages)
    AND NOT EXISTS (
        FROM delivery_feed d
        WHERE d.order_uuid = o.order_uuid AND d.status IN ('SHIPPED', 'DELIVERED', 'CANCELLED')
            AND d.sent_at BETWEEN o.sent_at - INTERVAL 1 HOUR AND o.sent_at + INTERVAL 48 HOUR
    )
