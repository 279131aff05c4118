SELECT
    CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings,
    CAST(sum(total_gross_revenue) AS DECIMAL(22,2)) AS total_revenue,
    CAST(sum(service_fee) AS DECIMAL(20,2)) AS platform_revenue,
    avg(CAST(booking_amount AS DOUBLE) / nullif(nights_booked, 0)) AS avg_nightly_rate
FROM confirmed_bookings
