WITH staged AS (
    SELECT CAST(booking_id AS VARCHAR) AS booking_id,
           CAST(listing_id AS BIGINT) AS listing_id,
           CAST(booking_date AS DATE) AS booking_date,
           CAST(nights_booked AS INTEGER) AS nights_booked,
           CAST(booking_status AS VARCHAR) AS booking_status,
           CAST(ROUND(booking_amount, 2) AS DECIMAL(10,2)) AS booking_amount,
           CAST(ROUND(cleaning_fee, 2) AS DECIMAL(10,2)) AS cleaning_fee,
           CAST(ROUND(service_fee, 2) AS DECIMAL(10,2)) AS service_fee,
           created_at
    FROM raw_bookings
    WHERE booking_id IS NOT NULL
), with_gross AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_status, booking_amount, cleaning_fee, service_fee,
           CAST(booking_amount + cleaning_fee + service_fee AS DECIMAL(12,2)) AS total_gross_revenue, created_at
    FROM staged
)
SELECT booking_id, listing_id, booking_date, nights_booked, booking_status, booking_amount, cleaning_fee, service_fee,
       total_gross_revenue, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY booking_id
        ORDER BY created_at DESC NULLS LAST, listing_id DESC NULLS LAST, booking_date DESC NULLS LAST,
                 nights_booked DESC NULLS LAST, booking_status DESC NULLS LAST, booking_amount DESC NULLS LAST,
                 cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST, total_gross_revenue DESC NULLS LAST) AS rn
    FROM with_gross
) WHERE rn = 1
