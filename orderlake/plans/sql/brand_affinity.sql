-- uses: sales
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS support FROM (
        SELECT DISTINCT customer_id, sale_date, brand FROM dated_orders
        WHERE customer_id IS NOT NULL AND brand IS NOT NULL
    )
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS baskets_both,
    a.support AS baskets_a, b.support AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, sale_date)) FROM items)
        / (a.support * b.support) AS lift
FROM items a JOIN items b USING (customer_id, sale_date) WHERE a.brand < b.brand
GROUP BY a.brand, b.brand, a.support, b.support HAVING count(*) >= 3
