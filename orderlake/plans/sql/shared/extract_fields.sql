-- The non-empty extract lines split into fields; an empty field is null.
extract_fields AS (
    SELECT file_name, line_no,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM extract_lines WHERE line_text != ''
)
