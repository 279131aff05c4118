SELECT d.host_id,
       CAST(count(DISTINCT f.listing_id) AS BIGINT) AS listings_booked,
       CAST(count(DISTINCT f.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(f.nights_booked) AS BIGINT) AS nights,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue
FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST
