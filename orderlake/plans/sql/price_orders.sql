-- uses: drafts
SELECT order_uuid, product_uuid, quantity, discount_pct, unit_price, total_amount, final_amount,
    profit
FROM completed_drafts
