SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT booking_id) AS n_bookings,
       avg(epoch_us(created_at) - epoch_us(earlier)) / 86400000000.0 AS avg_days
FROM (
    SELECT booking_id, created_at, booking_status AS to_status,
           lag(booking_status) OVER w AS from_status, lag(created_at) OVER w AS earlier
    FROM (SELECT DISTINCT booking_id, created_at, booking_status FROM raw_bookings
          WHERE booking_id IS NOT NULL AND created_at IS NOT NULL)
    WINDOW w AS (PARTITION BY booking_id ORDER BY created_at, booking_status NULLS LAST)
)
WHERE earlier IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
