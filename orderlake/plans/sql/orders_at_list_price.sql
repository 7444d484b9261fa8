-- uses: messages
SELECT o.order_uuid, o.product_uuid, o.sent_at, o.unit_price,
    if(m.seq IS NULL, p.unit_price, m.unit_price) AS list_price, m.sent_at AS listed_at,
    o.unit_price - list_price AS price_gap
FROM first_orders o
ASOF LEFT JOIN product_feed m ON m.product_uuid = o.product_uuid AND m.seq < o.seq
LEFT JOIN dim_products p ON p.product_uuid = o.product_uuid
