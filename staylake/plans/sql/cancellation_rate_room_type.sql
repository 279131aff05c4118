SELECT room_type, bookings, cancelled, CAST(cancelled AS DOUBLE) / nullif(bookings, 0) AS cancellation_rate
FROM (
    SELECT d.room_type,
           CAST(count(DISTINCT f.booking_id) AS BIGINT) AS bookings,
           CAST(count(DISTINCT CASE WHEN f.booking_status = 'cancelled' THEN f.booking_id END) AS BIGINT) AS cancelled
    FROM fct_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
    GROUP BY 1
)
