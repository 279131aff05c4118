SELECT 'raw_hosts' AS table_name, source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT host_id) AS BIGINT) AS n_keys, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM raw_hosts GROUP BY 1, 2
UNION ALL
SELECT 'raw_listings', source_file, CAST(count(*) AS BIGINT), CAST(count(DISTINCT listing_id) AS BIGINT), min(created_at), max(created_at)
FROM raw_listings GROUP BY 1, 2
UNION ALL
SELECT 'raw_bookings', source_file, CAST(count(*) AS BIGINT), CAST(count(DISTINCT booking_id) AS BIGINT), min(created_at), max(created_at)
FROM raw_bookings GROUP BY 1, 2
