SELECT CAST(year(h.host_since_date) AS INTEGER) AS cohort_year,
       CAST(year(f.booking_date) AS INTEGER) AS booking_year,
       CAST(count(DISTINCT d.host_id) AS BIGINT) AS hosts,
       CAST(count(DISTINCT f.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue
FROM confirmed_bookings f
LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
LEFT JOIN dim_hosts h ON d.host_id = h.host_id
GROUP BY 1, 2
