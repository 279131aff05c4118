SELECT 'raw_hosts' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE host_id IS NULL) AS BIGINT) AS n_null_keys,
       CAST(count(DISTINCT host_id) AS BIGINT) AS n_distinct_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT host_id FROM raw_hosts WHERE host_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_hosts)) AS BIGINT) AS n_repeated_rows
FROM raw_hosts
UNION ALL
SELECT 'raw_listings', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE listing_id IS NULL) AS BIGINT),
       CAST(count(DISTINCT listing_id) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id FROM raw_listings WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_listings)) AS BIGINT)
FROM raw_listings
UNION ALL
SELECT 'raw_bookings', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT),
       CAST(count(DISTINCT booking_id) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT booking_id FROM raw_bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_bookings)) AS BIGINT)
FROM raw_bookings
