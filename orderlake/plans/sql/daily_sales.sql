-- uses: sales
FROM daily_sales
