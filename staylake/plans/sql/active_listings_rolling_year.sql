-- Both counts are taken anew from all bookings for every month.
WITH booked AS (
    SELECT DISTINCT listing_id, date_trunc('month', booking_date) AS month
    FROM confirmed_bookings WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM booked
)
SELECT CAST(m.month AS TIMESTAMP) AS month,
       count(DISTINCT CASE WHEN b.month = m.month THEN b.listing_id END) AS active_listings,
       count(DISTINCT b.listing_id) AS active_listings_12m
FROM months m LEFT JOIN booked b ON b.month <= m.month AND b.month > m.month - INTERVAL 12 MONTH
GROUP BY 1
