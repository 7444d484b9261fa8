-- uses: sales
SELECT bucket, count(order_id) AS total_orders,
    coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue,
    coalesce(sum(profit), 0)::decimal(20,2) AS total_profit
FROM unnest(['no_product', 'no_order_time', 'off_calendar', 'no_location', 'aggregated']) b(bucket)
LEFT JOIN wide_orders ON bucket = CASE
    WHEN NOT has_product THEN 'no_product'
    WHEN sale_date IS NULL THEN if(ordered_at IS NULL, 'no_order_time', 'off_calendar')
    WHEN NOT has_location THEN 'no_location'
    ELSE 'aggregated'
END
GROUP BY ALL
