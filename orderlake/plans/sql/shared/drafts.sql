-- Draft orders with their prices and milestones.
completed_drafts AS (
    SELECT d.*, product_id, unit_price,
        (unit_price::decimal(22,2) * quantity)::decimal(22,2) AS total_amount,
        round(total_amount * (1 - discount_pct * 0.01), 2)::decimal(22,2) AS final_amount,
        (final_amount - cost_price::decimal(22,2) * quantity)::decimal(22,2) AS profit,
        if(order_status = 'PLACED', NULL, ordered_at + INTERVAL 1 DAY) AS shipped_at,
        if(order_status = 'DELIVERED', shipped_at + to_days(transit_days), NULL) AS delivered_at
    FROM order_drafts d LEFT JOIN dim_products USING (product_uuid)
)
