-- uses: messages, loads
WITH counts AS (
    SELECT stage, count(is_stored) FILTER (order_uuid IS NULL) AS null_order_uuid,
        count(is_stored) FILTER (final_amount < 0) AS negative_amount,
        count(is_stored) AS empty_fact
    FROM (VALUES ('stored'), ('loaded')) stages(stage) LEFT JOIN (
        SELECT true AS is_stored, order_uuid, final_amount FROM fact_orders
        UNION ALL SELECT false, order_uuid, final_amount FROM backlog_orders
    ) ON is_stored OR stage = 'loaded'
    GROUP BY stage
)
SELECT *, (observed > 0) = (check_name = 'empty_fact') AS passed
FROM counts UNPIVOT (observed FOR check_name IN (null_order_uuid, negative_amount, empty_fact))
