-- uses: extract_fields
SELECT file_name, f[1] AS order_uuid,
    try_cast(regexp_replace(f[2], '(Z|[+-]\d\d:\d\d)$', '') AS timestamp) AS ordered_at,
    f[3] AS full_name, f[4] AS country, f[5] AS product_name, f[6] AS category,
    try_cast(f[7] AS int) AS quantity, try_cast(f[8] AS decimal(10,2)) AS final_amount,
    f[9] AS order_status, f[10] = 'true' AS is_returned
FROM extract_fields
WHERE line_no > 1 AND len(f) = 10
    AND (f[2] IS NULL OR ordered_at IS NOT NULL
        AND f[2] SIMILAR TO '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
    AND (f[7] IS NULL OR quantity IS NOT NULL AND f[7] SIMILAR TO '-?\d+')
    AND (f[8] IS NULL OR final_amount IS NOT NULL
        AND f[8] SIMILAR TO '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
    AND (f[10] IS NULL OR f[10] IN ('true', 'false'))
