WITH g AS (
    SELECT d.room_type, CAST(sum(f.total_gross_revenue) AS DECIMAL(22,2)) AS revenue
    FROM confirmed_bookings f LEFT JOIN dim_listings d ON f.listing_id = d.listing_id
    GROUP BY 1
), t AS (
    SELECT CAST(sum(total_gross_revenue) AS DECIMAL(22,2)) AS total_revenue FROM confirmed_bookings
)
SELECT g.room_type, g.revenue, t.total_revenue,
       CAST(g.revenue AS DOUBLE) / nullif(CAST(t.total_revenue AS DOUBLE), 0) * 100 AS revenue_pct
FROM g, t
