SELECT 'bronze_hosts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_hosts
UNION ALL SELECT 'bronze_listings', CAST(count(*) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'bronze_bookings', CAST(count(*) AS BIGINT) FROM raw_bookings
