SELECT d.city, d.country,
       CAST(sum(m.total_monthly_gross_revenue) AS DECIMAL(32,2)) AS total_revenue,
       CAST(count(DISTINCT m.listing_id) AS BIGINT) AS listings
FROM fct_monthly_listing_performance m LEFT JOIN dim_listings d ON m.listing_id = d.listing_id
GROUP BY 1, 2
