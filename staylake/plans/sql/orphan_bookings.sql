SELECT f.* FROM fct_bookings f
WHERE f.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_listings d WHERE d.listing_id = f.listing_id)
