SELECT city, performance_month, bookings, cancellations,
       CAST(cancellations AS DOUBLE) / nullif(bookings, 0) AS cancellation_rate
FROM (
    SELECT d.city, m.performance_month,
           CAST(sum(m.total_bookings_received) AS BIGINT) AS bookings,
           CAST(sum(m.total_bookings_cancelled) AS BIGINT) AS cancellations
    FROM fct_monthly_listing_performance m LEFT JOIN dim_listings d ON m.listing_id = d.listing_id
    GROUP BY 1, 2
)
