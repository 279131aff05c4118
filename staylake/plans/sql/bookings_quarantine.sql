SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, reasons
FROM (
    SELECT r.*, list_filter([
        CASE WHEN EXISTS (SELECT 1 FROM raw_bookings o WHERE o.booking_id = r.booking_id AND o.created_at IS NOT DISTINCT FROM r.created_at
            AND row(o.listing_id, o.booking_date, o.nights_booked, o.booking_amount, o.cleaning_fee, o.service_fee, o.booking_status)
                IS DISTINCT FROM row(r.listing_id, r.booking_date, r.nights_booked, r.booking_amount, r.cleaning_fee, r.service_fee, r.booking_status))
            THEN 'conflict' END,
        CASE WHEN abs(round(booking_amount, 2)) >= 100000000 OR abs(round(cleaning_fee, 2)) >= 100000000
            OR abs(round(service_fee, 2)) >= 100000000 OR nights_booked NOT BETWEEN -2147483648 AND 2147483647 THEN 'misfit' END,
        CASE WHEN booking_id IS NULL THEN 'no_id' END,
        CASE WHEN copy > 1 THEN 'repeat' END,
        CASE WHEN EXISTS (SELECT 1 FROM raw_bookings o WHERE o.booking_id = r.booking_id
            AND (o.created_at > r.created_at OR (r.created_at IS NULL AND o.created_at IS NOT NULL))) THEN 'superseded' END,
        CASE WHEN listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_listings l WHERE l.listing_id = r.listing_id) THEN 'unknown_listing' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id, listing_id, booking_date, nights_booked, booking_amount,
            cleaning_fee, service_fee, booking_status, created_at) AS copy
        FROM raw_bookings
    ) r
)
WHERE len(reasons) > 0
