SELECT product_uuid AS msg_key, product_uuid, brand || ' ' || item_name AS product_name, category,
    item_name AS subcategory, brand, unit_price,
    try_cast(round(unit_price * cost_ratio, 2) AS decimal(10,2)) AS cost_price
FROM catalog_entries
WHERE (
    length(product_uuid) > 50 OR length(brand || ' ' || item_name) > 200
    OR greatest(length(category), length(item_name), length(brand)) > 100
    OR abs(round(unit_price * cost_ratio, 2)) >= 100000000
) IS NOT TRUE
