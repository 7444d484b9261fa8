-- uses: drafts
SELECT order_uuid, order_status, ordered_at, shipped_at, delivered_at FROM completed_drafts
