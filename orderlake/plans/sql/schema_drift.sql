-- uses: messages
SELECT topic, field_name, count(*) AS messages, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM (SELECT topic, sent_at, unnest(json_keys(doc)) AS field_name FROM message_log)
ANTI JOIN field_rules USING (topic, field_name)
WHERE topic IN (SELECT topic FROM field_rules) GROUP BY ALL
