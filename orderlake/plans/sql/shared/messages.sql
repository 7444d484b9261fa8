-- Every message once, with its place in the log, the problems of its fields, and typed feeds.
field_rules(topic, field_name, kind, size, required) AS (VALUES
    ('ecom.customers', 'customer_uuid', 'uuid', 50, true),
    ('ecom.customers', 'full_name', 'text', 100, true),
    ('ecom.customers', 'email', 'text', 100, true),
    ('ecom.customers', 'age', 'int', NULL, true),
    ('ecom.customers', 'gender', 'text', 20, true),
    ('ecom.customers', 'membership_tier', 'text', 20, true),
    ('ecom.customers', 'city', 'text', 100, true),
    ('ecom.customers', 'country', 'text', 100, true),
    ('ecom.products', 'product_uuid', 'uuid', 50, true),
    ('ecom.products', 'product_name', 'text', 200, true),
    ('ecom.products', 'category', 'text', 100, true),
    ('ecom.products', 'subcategory', 'text', 100, true),
    ('ecom.products', 'brand', 'text', 100, true),
    ('ecom.products', 'unit_price', 'decimal', 10, true),
    ('ecom.products', 'cost_price', 'decimal', 10, true),
    ('ecom.orders', 'order_uuid', 'uuid', 50, true),
    ('ecom.orders', 'customer_uuid', 'uuid', 50, true),
    ('ecom.orders', 'product_uuid', 'uuid', 50, true),
    ('ecom.orders', 'quantity', 'int', NULL, true),
    ('ecom.orders', 'unit_price', 'decimal', 10, true),
    ('ecom.orders', 'total_amount', 'decimal', 10, true),
    ('ecom.orders', 'discount_pct', 'decimal', 5, true),
    ('ecom.orders', 'final_amount', 'decimal', 10, true),
    ('ecom.orders', 'profit', 'decimal', 10, true),
    ('ecom.orders', 'order_status', 'text', 30, true),
    ('ecom.orders', 'payment_method', 'text', 30, true),
    ('ecom.orders', 'delivery_days', 'int', NULL, true),
    ('ecom.orders', 'is_returned', 'boolean', NULL, true),
    ('ecom.orders', 'region', 'text', 50, false),
    ('ecom.orders', 'city', 'text', 100, false),
    ('ecom.orders', 'country', 'text', 100, false),
    ('ecom.orders', 'ordered_at', 'time', NULL, false),
    ('ecom.orders', 'shipped_at', 'time', NULL, false),
    ('ecom.orders', 'delivered_at', 'time', NULL, false),
    ('ecom.deliveries', 'delivery_uuid', 'uuid', 50, true),
    ('ecom.deliveries', 'order_uuid', 'uuid', 50, true),
    ('ecom.deliveries', 'status', 'text', NULL, true),
    ('ecom.deliveries', 'carrier', 'text', NULL, true),
    ('ecom.deliveries', 'tracking_no', 'text', NULL, true),
    ('ecom.deliveries', 'updated_at', 'time', NULL, true)
),
message_log AS MATERIALIZED (
    SELECT *,
        row_number() OVER (ORDER BY
            sent_at,
            list_position(['ecom.customers', 'ecom.products', 'ecom.orders'], topic),
            topic, partition_no, offset_no
        ) AS seq,
        CASE WHEN encode(body) = msg_value AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN body END AS doc
    FROM (SELECT DISTINCT *, decode(msg_value, 'replace') AS body FROM topic_messages)
),
message_fields AS MATERIALIZED (
    SELECT seq, topic, sent_at, field_name,
        json_extract_string(doc, field_name) AS raw,
        CASE
            WHEN required AND NOT json_exists(doc, field_name) THEN 'missing'
            WHEN raw IS NULL THEN CASE WHEN kind = 'uuid' THEN 'null_uuid' END
            WHEN kind IN ('uuid', 'text') THEN CASE WHEN length(raw) > size THEN 'too_long' END
            WHEN kind = 'boolean' AND raw IN ('true', 'false') THEN NULL
            WHEN kind = 'int' AND raw SIMILAR TO '-?\d+' AND try_cast(raw AS int) IS NOT NULL
                THEN NULL
            WHEN kind = 'decimal' AND raw SIMILAR TO '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'
                AND abs(try_cast(raw AS decimal(18,2))) < 10 ** (size - 2) THEN NULL
            WHEN kind = 'time'
                AND raw SIMILAR TO
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
                AND try_cast(left(raw, 19) AS timestamp) IS NOT NULL THEN NULL
            ELSE 'bad_value'
        END AS problem,
        CASE WHEN problem IS NULL THEN
            if(kind = 'time', regexp_replace(raw, '(Z|[+-]\d\d:\d\d)$', ''), raw)
        END AS clean
    FROM message_log JOIN field_rules USING (topic)
    WHERE doc IS NOT NULL
),
messages AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN lacks_key THEN 'missing_field'
            WHEN problems > 0 THEN 'bad_value'
        END AS defect
    FROM message_log LEFT JOIN (
        SELECT seq, map(list(field_name), list(clean)) AS v,
            bool_or(problem = 'missing') AS lacks_key, count(problem) AS problems
        FROM message_fields GROUP BY seq
    ) USING (seq)
),
customer_feed AS (
    SELECT seq, partition_no, offset_no, sent_at,
        v['customer_uuid'] AS customer_uuid, v['full_name'] AS full_name, v['email'] AS email,
        v['age']::int AS age, v['gender'] AS gender, v['membership_tier'] AS membership_tier,
        v['city'] AS city, v['country'] AS country
    FROM messages WHERE topic = 'ecom.customers' AND defect IS NULL
),
product_feed AS (
    SELECT seq, partition_no, offset_no, sent_at,
        v['product_uuid'] AS product_uuid, v['product_name'] AS product_name,
        v['category'] AS category, v['subcategory'] AS subcategory, v['brand'] AS brand,
        v['unit_price']::decimal(10,2) AS unit_price, v['cost_price']::decimal(10,2) AS cost_price
    FROM messages WHERE topic = 'ecom.products' AND defect IS NULL
),
order_feed AS (
    SELECT seq, partition_no, offset_no, sent_at,
        v['order_uuid'] AS order_uuid, v['customer_uuid'] AS customer_uuid,
        v['product_uuid'] AS product_uuid, v['quantity']::int AS quantity,
        v['unit_price']::decimal(10,2) AS unit_price,
        v['total_amount']::decimal(10,2) AS total_amount,
        v['discount_pct']::decimal(5,2) AS discount_pct,
        v['final_amount']::decimal(10,2) AS final_amount, v['profit']::decimal(10,2) AS profit,
        v['order_status'] AS order_status, v['payment_method'] AS payment_method,
        v['delivery_days']::int AS delivery_days, v['is_returned']::boolean AS is_returned,
        v['region'] AS region, v['city'] AS city, v['country'] AS country,
        v['ordered_at']::timestamp AS ordered_at, v['shipped_at']::timestamp AS shipped_at,
        v['delivered_at']::timestamp AS delivered_at
    FROM messages WHERE topic = 'ecom.orders' AND defect IS NULL
),
delivery_feed AS (
    SELECT seq, partition_no, offset_no, sent_at,
        v['delivery_uuid'] AS delivery_uuid, v['order_uuid'] AS order_uuid, v['status'] AS status,
        v['carrier'] AS carrier, v['tracking_no'] AS tracking_no,
        v['updated_at']::timestamp AS updated_at
    FROM messages WHERE topic = 'ecom.deliveries' AND defect IS NULL
),
first_orders AS (SELECT DISTINCT ON (order_uuid) * FROM order_feed ORDER BY seq),
latest_deliveries AS (
    SELECT DISTINCT ON (order_uuid) * FROM delivery_feed
    WHERE status IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, seq DESC
)
