WITH bounds AS (
    SELECT min(performance_month) AS lo, max(performance_month) AS hi FROM fct_monthly_listing_performance
), months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM bounds
), occ AS (
    SELECT listing_id, CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month, sum(nights_booked) AS nights
    FROM stg_bookings
    WHERE booking_status IS DISTINCT FROM 'cancelled' AND listing_id IS NOT NULL AND booking_date IS NOT NULL
    GROUP BY 1, 2
), grid AS (
    SELECT d.listing_id, d.city, months.month, day(last_day(CAST(months.month AS DATE))) AS days
    FROM dim_listings d, months
    WHERE d.listing_id IS NOT NULL
)
SELECT g.city, g.month,
       CAST(count(*) AS BIGINT) AS listings,
       CAST(sum(g.days) AS BIGINT) AS available_nights,
       CAST(sum(least(coalesce(o.nights, 0), g.days)) AS BIGINT) AS occupied_nights,
       CAST(sum(least(coalesce(o.nights, 0), g.days)) AS DOUBLE) / nullif(sum(g.days), 0) AS occupancy_rate
FROM grid g LEFT JOIN occ o ON g.listing_id = o.listing_id AND g.month = o.month
GROUP BY 1, 2
