WITH members AS (
    SELECT 'customer_id' AS key_name, customer_id AS id FROM dim_customers
    UNION ALL SELECT 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'time_id', time_id FROM dim_time
    UNION ALL SELECT 'location_id', location_id FROM dim_locations
),
uses AS (
    FROM fact_orders
    UNPIVOT INCLUDE NULLS (id FOR key_name IN (customer_id, product_id, time_id, location_id))
)
SELECT k.key_name,
    count(order_id) FILTER (u.id IS NULL) AS null_orders,
    count(u.id) FILTER (m.id IS NULL) AS dangling_orders,
    count(DISTINCT u.id) FILTER (m.id IS NULL) AS dangling_ids,
    count(order_id) FILTER (m.id IS NOT NULL) AS matched_orders,
    count(DISTINCT m.id) AS dimension_rows,
    count(m.id) FILTER (order_id IS NULL) AS unused_rows
FROM uses u FULL JOIN members m ON u.key_name = m.key_name AND u.id = m.id
RIGHT JOIN unnest(['customer_id', 'product_id', 'time_id', 'location_id']) k(key_name)
    ON k.key_name = coalesce(u.key_name, m.key_name)
GROUP BY ALL
