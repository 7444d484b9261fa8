WITH tests AS (
    SELECT order_uuid, 'total_amount' AS amount_name, total_amount AS stored_value,
        unit_price::decimal(22,2) * quantity AS expected
    FROM fact_orders
    UNION ALL
    SELECT order_uuid, 'final_amount', final_amount,
        round(total_amount::decimal(22,2) * (1 - discount_pct * 0.01), 2)
    FROM fact_orders
    UNION ALL
    SELECT order_uuid, 'profit', profit, final_amount - cost_price::decimal(22,2) * quantity
    FROM fact_orders JOIN dim_products USING (product_id)
)
SELECT order_uuid, amount_name, stored_value, expected::decimal(22,2) AS expected_value,
    (stored_value - expected)::decimal(22,2) AS difference
FROM tests WHERE abs(stored_value - expected) > 0.01
