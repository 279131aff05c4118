WITH per AS (
    SELECT d.city, m.listing_id, CAST(sum(m.total_monthly_gross_revenue) AS DECIMAL(32,2)) AS listing_revenue
    FROM fct_monthly_listing_performance m JOIN dim_listings d ON m.listing_id = d.listing_id
    WHERE d.city IS NOT NULL
    GROUP BY 1, 2
), c AS (
    SELECT city, CAST(sum(listing_revenue) AS DECIMAL(32,2)) AS city_revenue FROM per GROUP BY 1
)
SELECT per.city, per.listing_id, per.listing_revenue, c.city_revenue,
       CAST(per.listing_revenue AS DOUBLE) / nullif(CAST(c.city_revenue AS DOUBLE), 0) * 100 AS share_pct
FROM per JOIN c ON per.city = c.city
