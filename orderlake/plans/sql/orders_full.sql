SELECT order_uuid, full_date AS sale_date, isodow(full_date) >= 6 AS is_weekend,
    customer_uuid, full_name, age, gender, membership_tier,
    product_uuid, product_name, category, subcategory, brand, l.city, l.country, region,
    quantity, f.unit_price, total_amount, discount_pct, final_amount, profit, order_status,
    payment_method, delivery_days, is_returned, ordered_at, shipped_at, delivered_at
FROM fact_orders f
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_time USING (time_id)
LEFT JOIN dim_locations l USING (location_id)
