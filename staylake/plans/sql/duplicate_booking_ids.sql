SELECT booking_id, CAST(count(*) AS BIGINT) AS n_records
FROM fct_bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
