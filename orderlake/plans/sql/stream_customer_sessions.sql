-- uses: messages
WITH pauses AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY customer_uuid ORDER BY seq)
        + INTERVAL 30 MINUTE AS paused
    FROM first_orders
),
numbered AS (
    SELECT *, sum(if(paused, 1, 0)) OVER (PARTITION BY customer_uuid ORDER BY seq) AS session_no
    FROM pauses
)
SELECT customer_uuid, min(sent_at) AS session_start, max(sent_at) AS session_end,
    count(*) AS total_orders, coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue
FROM numbered GROUP BY customer_uuid, session_no
