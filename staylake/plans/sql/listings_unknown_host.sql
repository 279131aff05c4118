SELECT l.listing_id, l.host_id FROM stg_listings l
WHERE l.host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_hosts h WHERE h.host_id = l.host_id)
