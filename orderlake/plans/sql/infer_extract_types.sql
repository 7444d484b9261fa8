-- uses: extract_fields
WITH header_cells AS (
    SELECT file_name, len(f) AS width, generate_subscripts(f, 1)::int AS column_no,
        unnest(f) AS column_name
    FROM extract_fields WHERE line_no = 1
),
cells AS (
    SELECT h.*, r.line_no, r.f[column_no] AS value
    FROM header_cells h
    LEFT JOIN extract_fields r ON r.file_name = h.file_name AND r.line_no > 1 AND len(r.f) = width
)
SELECT file_name, column_no, column_name, count(value) AS filled_values,
    count(line_no) - count(value) AS empty_values,
    CASE
        WHEN count(value) = 0 THEN 'unknown'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(value SIMILAR TO '-?\d+') AND count(try_cast(value AS bigint)) = count(value)
            THEN 'integer'
        WHEN bool_and(value SIMILAR TO '-?\d+(\.\d+)?') THEN 'number'
        ELSE 'text'
    END AS inferred_type
FROM cells GROUP BY file_name, column_no, column_name
