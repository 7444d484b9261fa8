-- uses: messages
SELECT order_id, order_uuid, order_status AS old_status, status AS new_status, carrier, updated_at
FROM fact_orders JOIN latest_deliveries USING (order_uuid)
WHERE order_status IS DISTINCT FROM status
