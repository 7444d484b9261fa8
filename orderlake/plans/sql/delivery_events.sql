SELECT DISTINCT delivery_uuid, order_uuid, order_status AS status, carrier,
    upper(tracking_no) AS tracking_no, updated_at
FROM order_drafts
