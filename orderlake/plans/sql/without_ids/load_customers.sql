-- uses: messages, loads
SELECT * EXCLUDE (seq, partition_no, offset_no, sent_at), TIMESTAMP '2026-04-19' AS created_at
FROM new_customers
