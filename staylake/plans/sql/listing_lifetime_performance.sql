SELECT listing_id,
       CAST(count(performance_month) AS BIGINT) AS months_active,
       CAST(sum(total_bookings_received) AS BIGINT) AS total_bookings,
       CAST(sum(total_nights_occupied) AS BIGINT) AS nights,
       CAST(sum(total_monthly_gross_revenue) AS DECIMAL(32,2)) AS gross_revenue,
       CAST(sum(total_bookings_cancelled) AS BIGINT) AS cancellations,
       min(performance_month) AS first_month,
       max(performance_month) AS last_month
FROM fct_monthly_listing_performance
GROUP BY 1
