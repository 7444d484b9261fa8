-- uses: messages
WITH starts AS (
    FROM (SELECT *, 0 AS seq FROM dim_customers UNION ALL BY NAME FROM customer_feed)
    QUALIFY [membership_tier, city, country] IS DISTINCT FROM
        lag([membership_tier, city, country]) OVER (PARTITION BY customer_uuid ORDER BY seq)
)
SELECT customer_uuid, row_number() OVER in_turn AS version_no, membership_tier, city, country,
    sent_at AS valid_from, lead(sent_at) OVER in_turn AS valid_to,
    lead(seq) OVER in_turn IS NULL AS is_current
FROM starts WINDOW in_turn AS (PARTITION BY customer_uuid ORDER BY seq)
