-- uses: messages
SELECT order_uuid, sent_at,
    f.order_status AS old_order_status, m.order_status AS new_order_status,
    f.is_returned AS old_is_returned, m.is_returned AS new_is_returned,
    f.final_amount AS old_final_amount, m.final_amount AS new_final_amount,
    f.ordered_at AS old_ordered_at, m.ordered_at AS new_ordered_at
FROM fact_orders f
JOIN (SELECT DISTINCT ON (order_uuid) * FROM order_feed ORDER BY seq DESC) m USING (order_uuid)
WHERE (f.order_status, f.is_returned, f.final_amount, f.ordered_at)
    IS DISTINCT FROM (m.order_status, m.is_returned, m.final_amount, m.ordered_at)
