SELECT CAST(date_trunc('month', f.booking_date) AS TIMESTAMP) AS month,
       d.is_superhost,
       CAST(count(DISTINCT f.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue,
       avg(CAST(f.booking_amount AS DOUBLE) / nullif(f.nights_booked, 0)) AS avg_nightly_rate
FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
GROUP BY 1, 2
