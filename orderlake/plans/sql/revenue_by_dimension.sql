-- uses: sales
SELECT grouping(country) = 0 AS by_country, grouping(brand) = 0 AS by_brand,
    grouping(category) = 0 AS by_category, country, brand, category, count(*) AS total_orders,
    sum(final_amount)::decimal(20,2) AS total_revenue, sum(profit)::decimal(20,2) AS total_profit
FROM wide_orders GROUP BY CUBE (country, brand, category) HAVING count(*) > 0
