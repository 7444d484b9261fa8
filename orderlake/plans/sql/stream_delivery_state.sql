-- uses: messages
SELECT order_uuid, status, carrier, tracking_no, updated_at, first_shipped_at, first_delivered_at
FROM latest_deliveries JOIN (
    SELECT order_uuid, min(updated_at) FILTER (status = 'SHIPPED') AS first_shipped_at,
        min(updated_at) FILTER (status = 'DELIVERED') AS first_delivered_at
    FROM delivery_feed GROUP BY ALL
) USING (order_uuid)
