-- Every pair of stays of a listing is compared night by night.
WITH latest AS (
    SELECT booking_id, listing_id, CAST(booking_date AS DATE) AS booking_date, CAST(nights_booked AS INTEGER) AS nights_booked, booking_status,
           row_number() OVER (
               PARTITION BY booking_id
               ORDER BY created_at DESC NULLS LAST, listing_id DESC NULLS LAST, booking_date DESC NULLS LAST,
                        nights_booked DESC NULLS LAST, booking_status DESC NULLS LAST) AS place
    FROM raw_bookings WHERE booking_id IS NOT NULL
), stays AS (
    SELECT * FROM latest
    WHERE place = 1 AND booking_status = 'confirmed' AND listing_id IS NOT NULL AND booking_date IS NOT NULL AND nights_booked >= 1
)
SELECT a.booking_id, a.listing_id, a.booking_date, a.nights_booked, count(*) AS n_overlaps
FROM stays a JOIN stays b ON a.listing_id = b.listing_id AND a.booking_id <> b.booking_id
     AND a.booking_date < b.booking_date + b.nights_booked AND b.booking_date < a.booking_date + a.nights_booked
GROUP BY ALL
