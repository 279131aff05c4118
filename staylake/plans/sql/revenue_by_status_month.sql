SELECT CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month, booking_status,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT booking_id) AS BIGINT) AS n_bookings,
       CAST(sum(booking_amount) AS DECIMAL(20,2)) AS rental_revenue,
       CAST(sum(total_gross_revenue) AS DECIMAL(22,2)) AS gross_revenue
FROM fct_bookings
GROUP BY 1, 2
