-- uses: sales
SELECT full_date, region, count(*) AS transit_orders,
    coalesce(sum(final_amount), 0)::decimal(20,2) AS transit_value,
    min(shipped_at) AS oldest_shipped_at
FROM wide_orders JOIN dim_time ON shipped_at::date <= full_date AND full_date < delivered_at::date
GROUP BY ALL
