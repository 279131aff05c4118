SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
FROM raw_bookings
GROUP BY ALL
HAVING count(*) > 1
