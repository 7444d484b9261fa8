-- uses: sales
FROM daily_sales WHERE sale_date = DATE '2026-04-04'
