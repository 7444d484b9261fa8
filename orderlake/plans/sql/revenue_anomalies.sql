-- uses: sales
WITH series AS (
    SELECT category, unnest(generate_series(
        min(sale_date), (SELECT max(sale_date) FROM dated_orders), INTERVAL 1 DAY
    ))::date AS sale_date
    FROM dated_orders GROUP BY category
),
days AS (
    SELECT category, sale_date, coalesce(sum(final_amount), 0)::decimal(20,2) AS day_revenue
    FROM (FROM series UNION ALL BY NAME FROM dated_orders) GROUP BY ALL
)
SELECT d.*, avg(b.day_revenue) AS baseline_mean, stddev_samp(b.day_revenue) AS baseline_stddev,
    (d.day_revenue - baseline_mean) / baseline_stddev AS z_score
FROM days d JOIN days b
    ON b.category IS NOT DISTINCT FROM d.category AND d.sale_date - b.sale_date BETWEEN 1 AND 28
GROUP BY d.category, d.sale_date, d.day_revenue
HAVING count(*) = 28 AND count(DISTINCT b.day_revenue) > 1 AND abs(z_score) > 3
