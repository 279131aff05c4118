WITH per AS (
    SELECT listing_id,
           CAST(sum(total_monthly_gross_revenue) AS DECIMAL(32,2)) AS revenue,
           CAST(sum(total_nights_occupied) AS BIGINT) AS nights
    FROM fct_monthly_listing_performance
    WHERE listing_id IS NOT NULL
    GROUP BY 1
    ORDER BY revenue DESC NULLS LAST, listing_id
    LIMIT 10
)
SELECT p.listing_id, d.city, d.room_type, p.revenue, p.nights
FROM per p LEFT JOIN dim_listings d ON p.listing_id = d.listing_id
ORDER BY p.revenue DESC NULLS LAST, p.listing_id
