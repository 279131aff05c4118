WITH bounds AS (
    SELECT min(performance_month) AS lo, max(performance_month) AS hi FROM fct_monthly_listing_performance
), months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM bounds
), occ AS (
    SELECT listing_id, CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month, sum(nights_booked) AS nights
    FROM stg_bookings
    WHERE booking_status IS DISTINCT FROM 'cancelled' AND listing_id IS NOT NULL AND booking_date IS NOT NULL
    GROUP BY 1, 2
), spine AS (
    SELECT d.listing_id, months.month,
           CAST(day(last_day(CAST(months.month AS DATE))) AS INTEGER) AS days_in_month
    FROM dim_listings d, months
    WHERE d.listing_id IS NOT NULL
)
SELECT s.listing_id, s.month, s.days_in_month,
       CAST(coalesce(o.nights, 0) AS BIGINT) AS occupied_nights,
       CAST(greatest(s.days_in_month - coalesce(o.nights, 0), 0) AS BIGINT) AS vacant_nights
FROM spine s LEFT JOIN occ o ON s.listing_id = o.listing_id AND s.month = o.month
