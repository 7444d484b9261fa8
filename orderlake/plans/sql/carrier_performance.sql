-- uses: messages
WITH parcels AS (
    SELECT carrier, min(updated_at) FILTER (status = 'SHIPPED') AS shipped,
        min(updated_at) FILTER (status = 'DELIVERED') AS delivered,
        if(delivered >= shipped, (epoch_us(delivered) - epoch_us(shipped)) / 3.6e9, NULL) AS transit
    FROM delivery_feed WHERE updated_at IS NOT NULL GROUP BY carrier, order_uuid
)
SELECT carrier, count(*) AS parcels, count(shipped) AS shipped_parcels,
    count(delivered) AS delivered_parcels, count(transit) AS timed_parcels,
    avg(transit) AS avg_transit_hours, max(transit) AS max_transit_hours
FROM parcels GROUP BY ALL
