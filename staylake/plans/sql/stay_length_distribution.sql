SELECT d.room_type, f.nights_booked,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT f.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue
FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
GROUP BY 1, 2
