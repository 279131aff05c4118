SELECT 'raw_hosts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_hosts
UNION ALL SELECT 'raw_listings', CAST(count(*) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'raw_bookings', CAST(count(*) AS BIGINT) FROM raw_bookings
