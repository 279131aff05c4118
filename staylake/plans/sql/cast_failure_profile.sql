SELECT 'raw_bookings' AS table_name, 'nights_booked' AS column_name,
       CAST(count(*) FILTER (WHERE nights_booked < -2147483648 OR nights_booked > 2147483647) AS BIGINT) AS n_bad FROM raw_bookings
UNION ALL SELECT 'raw_bookings', 'booking_amount', CAST(count(*) FILTER (WHERE abs(round(booking_amount, 2)) >= 100000000) AS BIGINT) FROM raw_bookings
UNION ALL SELECT 'raw_bookings', 'cleaning_fee', CAST(count(*) FILTER (WHERE abs(round(cleaning_fee, 2)) >= 100000000) AS BIGINT) FROM raw_bookings
UNION ALL SELECT 'raw_bookings', 'service_fee', CAST(count(*) FILTER (WHERE abs(round(service_fee, 2)) >= 100000000) AS BIGINT) FROM raw_bookings
UNION ALL SELECT 'raw_listings', 'accommodates', CAST(count(*) FILTER (WHERE accommodates < -2147483648 OR accommodates > 2147483647) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'raw_listings', 'bedrooms', CAST(count(*) FILTER (WHERE bedrooms < -2147483648 OR bedrooms > 2147483647) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'raw_listings', 'bathrooms', CAST(count(*) FILTER (WHERE round(bathrooms, 0) < -2147483648 OR round(bathrooms, 0) > 2147483647) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'raw_listings', 'price_per_night', CAST(count(*) FILTER (WHERE abs(round(price_per_night, 2)) >= 100000000) AS BIGINT) FROM raw_listings
UNION ALL SELECT 'raw_hosts', 'response_rate', CAST(count(*) FILTER (WHERE abs(response_rate) >= 1000) AS BIGINT) FROM raw_hosts
