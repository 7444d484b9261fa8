-- uses: sales
WITH durations AS (
    SELECT date_trunc('month', ordered_at)::date AS month_start, region, delivery_days,
        (epoch_us(delivered_at) - epoch_us(ordered_at)) // 1_000_000 AS duration
    FROM wide_orders WHERE order_status = 'DELIVERED' AND delivered_at >= ordered_at
)
SELECT month_start, region, count(*) AS delivered_orders,
    list(duration ORDER BY duration)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(duration ORDER BY duration)[(count(*) * 90 + 99) // 100] AS p90_seconds,
    list(duration ORDER BY duration)[(count(*) * 99 + 99) // 100] AS p99_seconds,
    count(*) FILTER (duration > delivery_days::bigint * 86_400) AS overdue_orders
FROM durations GROUP BY month_start, region
