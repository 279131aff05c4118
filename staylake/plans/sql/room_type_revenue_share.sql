SELECT 'Private room' AS room_type,
       CAST(sum(CASE WHEN d.room_type = 'Private room' THEN f.total_gross_revenue END) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(CASE WHEN d.room_type = 'Private room' THEN f.total_gross_revenue END) AS DOUBLE)
           / nullif(CAST(sum(f.total_gross_revenue) AS DOUBLE), 0) * 100 AS revenue_pct
FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
