-- uses: messages
SELECT topic, field_name, problem, count(*) AS messages, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM message_fields WHERE problem IS NOT NULL GROUP BY ALL
