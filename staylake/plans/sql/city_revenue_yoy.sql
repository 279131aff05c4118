WITH cm AS (
    SELECT d.city, m.performance_month AS month, CAST(sum(m.total_monthly_gross_revenue) AS DECIMAL(32,2)) AS revenue
    FROM fct_monthly_listing_performance m JOIN dim_listings d ON m.listing_id = d.listing_id
    WHERE d.city IS NOT NULL AND m.performance_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT cur.city, cur.month, cur.revenue, prev.revenue AS prior_year_revenue,
       CAST(cur.revenue - prev.revenue AS DOUBLE) / nullif(CAST(prev.revenue AS DOUBLE), 0) * 100 AS yoy_pct
FROM cm cur LEFT JOIN cm prev ON prev.city = cur.city AND prev.month = cur.month - INTERVAL 12 MONTH
