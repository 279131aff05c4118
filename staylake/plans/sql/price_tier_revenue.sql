SELECT CASE WHEN d.price_per_night < 100 THEN 'budget'
            WHEN d.price_per_night < 250 THEN 'mid'
            WHEN d.price_per_night >= 250 THEN 'premium' END AS price_tier,
       CAST(count(DISTINCT f.listing_id) AS BIGINT) AS n_listings,
       CAST(count(DISTINCT f.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue
FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
GROUP BY 1
