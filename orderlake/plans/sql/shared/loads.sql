-- What the log adds to the warehouse, loaded as one backlog or message by message.
new_customers AS (
    SELECT DISTINCT ON (customer_uuid) * FROM customer_feed
    ANTI JOIN dim_customers USING (customer_uuid) ORDER BY seq
),
new_products AS (
    SELECT DISTINCT ON (product_uuid) * FROM product_feed
    ANTI JOIN dim_products USING (product_uuid) ORDER BY seq
),
resolved_orders AS (
    SELECT o.*, c.membership_tier, p.category,
        c.seq AS customer_seq, p.seq AS product_seq,
        greatest(c.sent_at, p.sent_at) AS resolvable_at,
        CASE
            WHEN (c.seq < o.seq) IS NOT TRUE THEN 'unknown_customer'
            WHEN (p.seq < o.seq) IS NOT TRUE THEN 'unknown_product'
        END AS early
    FROM order_feed o
    LEFT JOIN (SELECT *, 0 AS seq FROM dim_customers UNION ALL BY NAME FROM new_customers) c
        USING (customer_uuid)
    LEFT JOIN (SELECT *, 0 AS seq FROM dim_products UNION ALL BY NAME FROM new_products) p
        USING (product_uuid)
),
backlog_orders AS (
    SELECT DISTINCT ON (order_uuid) * FROM resolved_orders ANTI JOIN fact_orders USING (order_uuid)
    WHERE customer_seq IS NOT NULL AND product_seq IS NOT NULL ORDER BY seq
),
streamed_orders AS (
    SELECT DISTINCT ON (order_uuid) * FROM resolved_orders ANTI JOIN fact_orders USING (order_uuid)
    WHERE early IS NULL ORDER BY seq
)
