-- uses: messages
WITH late AS (SELECT seq, sent_at::date - ordered_at::date AS delay FROM order_feed WHERE delay > 0)
SELECT topic, date_trunc('hour', sent_at) AS window_start, count(*) AS messages,
    count(*) FILTER (defect = 'malformed') AS malformed,
    count(*) FILTER (defect != 'malformed') AS invalid,
    count(delay) AS late_orders, max(delay)::int AS max_delay_days
FROM messages SEMI JOIN field_rules USING (topic) LEFT JOIN late USING (seq) GROUP BY ALL
