WITH vals AS (
    SELECT 'raw_listings' AS table_name, 'room_type' AS column_name, room_type AS value FROM raw_listings
    UNION ALL SELECT 'raw_listings', 'city', city FROM raw_listings
    UNION ALL SELECT 'raw_listings', 'country', country FROM raw_listings
    UNION ALL SELECT 'raw_listings', 'property_type', property_type FROM raw_listings
    UNION ALL SELECT 'raw_bookings', 'booking_status', booking_status FROM raw_bookings
), counted AS (
    SELECT table_name, column_name, value, count(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, lower(trim(nfc_normalize(value))) AS normal_form,
       CAST(count(*) AS BIGINT) AS n_variants, list_sort(list(value)) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM counted GROUP BY 1, 2, 3 HAVING count(*) >= 2
