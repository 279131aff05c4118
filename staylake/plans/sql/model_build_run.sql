SELECT 'bronze' AS layer, 'bronze_hosts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_hosts
UNION ALL SELECT 'bronze', 'bronze_listings', CAST(count(*) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'bronze', 'bronze_bookings', CAST(count(*) AS BIGINT) FROM raw_bookings
UNION ALL SELECT 'silver', 'stg_hosts', CAST(count(*) AS BIGINT) FROM stg_hosts
UNION ALL SELECT 'silver', 'stg_listings', CAST(count(*) AS BIGINT) FROM stg_listings
UNION ALL SELECT 'silver', 'stg_bookings', CAST(count(*) AS BIGINT) FROM stg_bookings
UNION ALL SELECT 'gold', 'dim_hosts', CAST(count(*) AS BIGINT) FROM dim_hosts
UNION ALL SELECT 'gold', 'dim_listings', CAST(count(*) AS BIGINT) FROM dim_listings
UNION ALL SELECT 'gold', 'fct_bookings', CAST(count(*) AS BIGINT) FROM fct_bookings
UNION ALL SELECT 'gold', 'fct_monthly_listing_performance', CAST(count(*) AS BIGINT) FROM fct_monthly_listing_performance
