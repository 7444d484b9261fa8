WITH buyers AS (
    SELECT customer_id, membership_tier,
        (DATE '2026-04-05' - max(ordered_at)::date)::int AS recency_days, count(*) AS total_orders,
        coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue
    FROM fact_orders JOIN dim_customers USING (customer_id)
    WHERE ordered_at < TIMESTAMP '2026-04-05' GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::int AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::int AS m_score
FROM buyers
