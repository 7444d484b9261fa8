SELECT min(location_id) AS location_id, city, state, country, region, postal_code,
    count(DISTINCT location_id) AS merged_rows, count(order_id) AS total_orders
FROM dim_locations LEFT JOIN fact_orders USING (location_id) GROUP BY ALL
