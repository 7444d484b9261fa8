WITH catalogue AS (
    SELECT product_id, coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue
    FROM dim_products LEFT JOIN fact_orders USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best AS rank_no, sum(total_revenue) OVER best AS so_far,
        sum(total_revenue) OVER () AS overall
    FROM catalogue WHERE total_revenue > 0 WINDOW best AS (ORDER BY total_revenue DESC, product_id)
)
SELECT product_id, total_revenue, rank_no, so_far / overall AS cumulative_share,
    CASE
        WHEN so_far - total_revenue < overall * 0.8 THEN 'A'
        WHEN so_far - total_revenue < overall * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM catalogue LEFT JOIN ranked USING (product_id)
