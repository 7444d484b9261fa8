-- uses: messages
WITH latest AS (
    SELECT DISTINCT ON (product_uuid) * EXCLUDE (seq, partition_no, offset_no, sent_at)
    FROM product_feed ORDER BY seq DESC
),
kept AS (SELECT * EXCLUDE (product_id, created_at) FROM dim_products),
written AS (FROM latest EXCEPT FROM kept)
SELECT *, if(product_uuid IN (SELECT product_uuid FROM kept), 'updated', 'inserted') AS outcome
FROM written
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN written USING (product_uuid)
