WITH purchases AS (
    SELECT customer_id, full_date, final_amount,
        date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::date AS cohort_month
    FROM fact_orders JOIN dim_customers USING (customer_id) JOIN dim_time USING (time_id)
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::int AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(final_amount), 0)::decimal(20,2) AS total_revenue,
    active_customers / cohort_size AS retention
FROM purchases JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
