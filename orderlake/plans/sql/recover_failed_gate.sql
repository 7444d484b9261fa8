-- uses: messages, loads, sales
WITH all_orders AS (
    SELECT sale_date, final_amount, false AS is_new,
        has_product AND has_location AND sale_date IS NOT NULL AS is_counted
    FROM wide_orders
    UNION ALL
    SELECT full_date, final_amount, true, full_date IS NOT NULL
    FROM backlog_orders LEFT JOIN dim_time ON full_date = ordered_at::date
)
SELECT sale_date, count(*) FILTER (is_new AND NOT is_moved) AS added_orders,
    count(*) FILTER (is_moved) AS quarantined_orders,
    coalesce(sum(final_amount) FILTER (is_moved), 0)::decimal(20,2) AS quarantined_amount,
    count(*) FILTER (is_counted AND NOT is_moved) AS total_orders,
    coalesce(sum(final_amount) FILTER (is_counted AND NOT is_moved), 0)::decimal(20,2)
        AS total_revenue
FROM (SELECT *, (final_amount < 0) IS TRUE AS is_moved FROM all_orders)
GROUP BY sale_date HAVING bool_or(is_new OR is_moved)
