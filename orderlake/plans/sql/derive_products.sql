SELECT product_uuid, brand || ' ' || item_name AS product_name, category, item_name AS subcategory,
    brand, unit_price, round(unit_price * cost_ratio, 2)::decimal(11,2) AS cost_price,
    listed_at AS created_at
FROM catalog_entries
