SELECT order_id, customer_id, ordered_at, row_number() OVER so_far AS order_no,
    (epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER so_far)) // 1_000_000 AS gap_seconds,
    (sum(coalesce(final_amount, 0)) OVER so_far)::decimal(20,2) AS running_revenue
FROM fact_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
