-- uses: sales
WITH sold AS (FROM wide_orders WHERE quantity > 0 AND cents IS NOT NULL AND sale_date IS NOT NULL),
monthly AS (
    SELECT date_trunc('month', sale_date)::date AS month_start, product_id,
        sum(quantity) AS units, sum(cents) AS cents
    FROM sold GROUP BY ALL
),
pairs AS (
    SELECT month_start, product_id, now.cents AS cents, was.cents AS old_cents,
        round((10 * was.cents * (now.units - was.units) // was.units)::decimal(30,0) * 0.1)::hugeint
            AS volume
    FROM monthly now FULL JOIN (
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::date AS month_start) FROM monthly
    ) was USING (month_start, product_id)
),
parts AS (
    SELECT month_start, category, sum(old_cents) AS previous_revenue,
        sum(cents) FILTER (old_cents IS NULL) AS new_products,
        -sum(old_cents) FILTER (cents IS NULL) AS lost_products,
        sum(volume) AS volume_effect, sum(cents - old_cents - volume) AS price_effect,
        sum(cents) AS total_revenue
    FROM pairs JOIN dim_products USING (product_id)
    WHERE month_start <= (SELECT max(sale_date) FROM sold) GROUP BY ALL
)
SELECT month_start, category,
    (coalesce(COLUMNS('_revenue|_products|_effect'), 0)::decimal(30,0) * 0.01)::decimal(20,2)
FROM parts
