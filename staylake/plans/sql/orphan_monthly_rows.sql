SELECT m.* FROM fct_monthly_listing_performance m
WHERE m.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_listings d WHERE d.listing_id = m.listing_id)
