-- uses: messages, loads
WITH outcomes AS (
    SELECT topic, sent_at::date AS sent_date,
        CASE
            WHEN topic NOT IN (SELECT topic FROM field_rules) THEN 'ignored'
            WHEN topic = 'ecom.deliveries' AND doc IS NOT NULL THEN 'ignored'
            WHEN defect IS NOT NULL THEN 'invalid'
            WHEN seq IN (SELECT seq FROM resolved_orders WHERE early IS NOT NULL) THEN 'orphaned'
            WHEN seq IN (
                SELECT seq FROM new_customers
                UNION ALL SELECT seq FROM new_products
                UNION ALL SELECT seq FROM streamed_orders
            ) THEN 'loaded'
            ELSE 'duplicate'
        END AS outcome
    FROM messages
)
SELECT topic, sent_date, count(*) AS messages,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'orphaned') AS orphaned,
    count(*) FILTER (outcome = 'ignored') AS ignored
FROM outcomes GROUP BY ALL
