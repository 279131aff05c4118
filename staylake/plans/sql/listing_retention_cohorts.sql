SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_listings, active_listings,
       active_listings / CAST(cohort_listings AS DOUBLE) AS retention
FROM (
    SELECT CAST(date_trunc('month', first_date) AS TIMESTAMP) AS cohort_month,
           date_diff('month', date_trunc('month', first_date), date_trunc('month', booking_date)) AS months_since,
           count(DISTINCT listing_id) AS active_listings
    FROM stg_bookings JOIN (
        SELECT listing_id, min(booking_date) AS first_date FROM stg_bookings WHERE booking_status = 'confirmed' GROUP BY listing_id
    ) USING (listing_id)
    WHERE booking_status = 'confirmed' AND booking_date IS NOT NULL
    GROUP BY 1, 2
) JOIN (
    SELECT CAST(date_trunc('month', first_date) AS TIMESTAMP) AS cohort_month, count(*) AS cohort_listings
    FROM (SELECT min(booking_date) AS first_date FROM stg_bookings
          WHERE booking_status = 'confirmed' AND listing_id IS NOT NULL GROUP BY listing_id)
    GROUP BY 1
) USING (cohort_month)
