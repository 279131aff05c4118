SELECT 'dim_listings' AS model, 'listing_id' AS column_name, 'unique' AS check_name,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM dim_listings WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_listings', 'listing_id', 'not_null', (SELECT CAST(count(*) AS BIGINT) FROM dim_listings WHERE listing_id IS NULL)
UNION ALL SELECT 'fct_bookings', 'booking_id', 'unique',
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT booking_id FROM fct_bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_bookings', 'booking_id', 'not_null', (SELECT CAST(count(*) AS BIGINT) FROM fct_bookings WHERE booking_id IS NULL)
UNION ALL SELECT 'fct_bookings', 'listing_id', 'relationships',
       (SELECT CAST(count(*) AS BIGINT) FROM fct_bookings f WHERE f.listing_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_listings d WHERE d.listing_id = f.listing_id))
UNION ALL SELECT 'fct_monthly_listing_performance', 'monthly_performance_id', 'unique',
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT monthly_performance_id FROM fct_monthly_listing_performance
          WHERE monthly_performance_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_monthly_listing_performance', 'monthly_performance_id', 'not_null',
       (SELECT CAST(count(*) AS BIGINT) FROM fct_monthly_listing_performance WHERE monthly_performance_id IS NULL)
UNION ALL SELECT 'fct_monthly_listing_performance', 'listing_id', 'relationships',
       (SELECT CAST(count(*) AS BIGINT) FROM fct_monthly_listing_performance m WHERE m.listing_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_listings d WHERE d.listing_id = m.listing_id))
