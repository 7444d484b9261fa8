-- uses: sales
WITH series AS (
    SELECT category, region, unnest(generate_series(
        min(sale_date), (SELECT max(sale_date) FROM daily_sales), INTERVAL 1 DAY
    ))::date AS sale_date
    FROM daily_sales GROUP BY category, region
),
days AS (
    SELECT category, region, sale_date,
    coalesce(sum(total_revenue), 0)::decimal(20,2) AS day_revenue
    FROM (FROM series UNION ALL BY NAME FROM daily_sales) GROUP BY ALL
)
SELECT *,
    (sum(day_revenue) OVER (line RANGE INTERVAL 6 DAY PRECEDING))::decimal(20,2) AS revenue_7d,
    (sum(day_revenue) OVER (line RANGE INTERVAL 27 DAY PRECEDING))::decimal(20,2) AS revenue_28d,
    (sum(day_revenue) OVER (line ROWS dayofyear(sale_date) - 1 PRECEDING))::decimal(20,2)
        AS revenue_ytd
FROM days WINDOW line AS (PARTITION BY category, region ORDER BY sale_date)
