SELECT category, discount_pct, count(*) AS total_orders,
    count(*) FILTER (profit < 0) AS loss_orders,
    count(*) FILTER (is_returned) AS returned_orders, avg(quantity) AS avg_quantity,
    sum(total_amount - final_amount)::decimal(21,2) AS discount_given,
    sum(profit + 0 * final_amount) / nullif(sum(final_amount + 0 * profit), 0) AS margin
FROM fact_orders JOIN dim_products USING (product_id) GROUP BY ALL
