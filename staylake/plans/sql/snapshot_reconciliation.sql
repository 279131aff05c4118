WITH f AS (
    SELECT listing_id, CAST(sum(total_gross_revenue) AS DECIMAL(22,2)) AS fact_gross,
           CAST(sum(nights_booked) AS BIGINT) AS fact_nights
    FROM fct_bookings GROUP BY 1
), s AS (
    SELECT listing_id, CAST(sum(total_monthly_gross_revenue) AS DECIMAL(32,2)) AS snapshot_gross,
           CAST(sum(total_nights_occupied) AS BIGINT) AS snapshot_nights
    FROM fct_monthly_listing_performance GROUP BY 1
)
SELECT f.listing_id, f.fact_gross, s.snapshot_gross, f.fact_nights, s.snapshot_nights,
       (f.fact_gross IS NOT DISTINCT FROM s.snapshot_gross) AND (f.fact_nights IS NOT DISTINCT FROM s.snapshot_nights) AS matches
FROM f LEFT JOIN s ON f.listing_id IS NOT DISTINCT FROM s.listing_id
