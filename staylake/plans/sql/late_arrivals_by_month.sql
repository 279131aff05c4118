WITH b AS (
    SELECT booking_date, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS arrival
    FROM raw_bookings WHERE booking_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE date_trunc('month', arrival) > date_trunc('month', booking_date)) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE arrival < booking_date) AS BIGINT) AS early_rows,
       CAST(max(arrival - booking_date) AS INTEGER) AS max_lateness_days
FROM b GROUP BY 1
