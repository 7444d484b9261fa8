-- uses: messages, loads
SELECT order_uuid, city, NULL::varchar AS state, country, region, NULL::varchar AS postal_code
FROM backlog_orders
