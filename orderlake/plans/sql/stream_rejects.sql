-- uses: messages, loads
SELECT topic, m.partition_no, m.offset_no, coalesce(defect, early) AS reason,
    octet_length(msg_value) AS value_bytes
FROM messages m LEFT JOIN resolved_orders USING (seq)
WHERE topic IN ('ecom.customers', 'ecom.products', 'ecom.orders') AND reason IS NOT NULL
    OR topic = 'ecom.deliveries' AND defect = 'malformed'
