-- uses: messages, loads, sales
WITH runs(run_date, sent_before) AS (VALUES
    (DATE '2026-04-12', TIMESTAMP '2026-04-12'), (DATE '2026-04-19', TIMESTAMP 'infinity')
),
all_orders AS (
    SELECT TIMESTAMP '-infinity' AS sent_at, order_uuid, final_amount, category, region,
        if(has_product AND has_location, sale_date, NULL) AS sale_date
    FROM wide_orders
    UNION ALL
    SELECT sent_at, order_uuid, final_amount, category, region, full_date
    FROM streamed_orders LEFT JOIN dim_time ON full_date = ordered_at::date
),
gates AS (
    SELECT run_date, sent_before, count(sent_at) AS fact_rows,
        CASE
            WHEN count(sent_at) > count(order_uuid) THEN 'null_order_uuid'
            WHEN min(final_amount) < 0 THEN 'negative_amount'
            WHEN count(sent_at) = 0 THEN 'empty_fact'
        END AS failed_check
    FROM runs LEFT JOIN all_orders ON sent_at < sent_before GROUP BY run_date, sent_before
),
refreshed AS (
    SELECT sale_date, count(*) AS orders, sum(final_amount) AS revenue
    FROM gates JOIN all_orders ON sale_date = run_date - 1 AND sent_at < sent_before
    WHERE failed_check IS NULL GROUP BY sale_date, category, region
)
SELECT run_date, fact_rows, failed_check, count(sale_date) AS aggregate_rows,
    coalesce(sum(orders), 0)::bigint AS aggregate_orders,
    sum(revenue)::decimal(20,2) AS aggregate_revenue
FROM gates LEFT JOIN refreshed ON sale_date < run_date GROUP BY ALL
