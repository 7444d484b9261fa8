WITH days(d) AS (
    SELECT full_date FROM dim_time
    UNION FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY)
)
SELECT d::date AS full_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
    rpad(monthname(d), 9, ' ') AS month_name, week(d) AS week, day(d) AS day_of_month,
    dayofweek(d) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name, isodow(d) >= 6 AS is_weekend,
    false AS is_holiday
FROM days
