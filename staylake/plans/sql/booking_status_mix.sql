SELECT booking_status, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT booking_id) AS BIGINT) AS n_bookings,
       COALESCE(booking_status = 'confirmed', false) AS counts_as_confirmed,
       COALESCE(booking_status = 'cancelled', false) AS counts_as_cancelled
FROM raw_bookings GROUP BY 1
