SELECT topic, sent_at::date AS sent_date, count(*) AS messages,
    count(DISTINCT msg_key) AS distinct_keys, count(*) - count(msg_value) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes
FROM (SELECT DISTINCT * FROM topic_messages)
WHERE topic IN ('ecom.customers', 'ecom.products', 'ecom.orders', 'ecom.deliveries') GROUP BY ALL
