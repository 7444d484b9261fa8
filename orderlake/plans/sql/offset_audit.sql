WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
        coalesce(
            offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no), 1
        ) - 1 AS gap
    FROM topic_messages GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, count(*) AS messages, sum(copies - 1)::bigint AS repeated_rows,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::bigint AS missing_offsets, max(gap) AS largest_gap
FROM offsets GROUP BY ALL
