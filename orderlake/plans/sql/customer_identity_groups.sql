WITH RECURSIVE accounts AS (
    SELECT customer_id,
        nullif(translate(
            trim(COLUMNS(['email', 'full_name', 'city', 'country']), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
    FROM dim_customers
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub
    FROM accounts WHERE email != 'none@shop.example'
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY full_name, city, country)
    FROM accounts WHERE full_name || city || country IS NOT NULL
),
links(a, b) AS (FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS person_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
