WITH tests AS (
    SELECT order_uuid, order_status,
        order_status IN ('SHIPPED', 'DELIVERED') AND shipped_at IS NULL AS missing_ship_time,
        order_status = 'PLACED' AND shipped_at IS NOT NULL AS unexpected_ship_time,
        order_status = 'DELIVERED' AND delivered_at IS NULL AS missing_delivery_time,
        order_status IS DISTINCT FROM 'DELIVERED' AND delivered_at IS NOT NULL
            AS unexpected_delivery_time,
        shipped_at < ordered_at AS shipped_before_ordered,
        delivered_at < shipped_at AS delivered_before_shipped
    FROM fact_orders
)
SELECT order_uuid, problem, order_status
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (order_uuid, order_status)) INTO NAME problem VALUE found)
WHERE found
