WITH cm AS (
    SELECT d.city, m.performance_month AS month, CAST(sum(m.total_monthly_gross_revenue) AS DECIMAL(32,2)) AS revenue
    FROM fct_monthly_listing_performance m JOIN dim_listings d ON m.listing_id = d.listing_id
    WHERE d.city IS NOT NULL AND m.performance_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT cur.city, cur.month, cur.revenue,
       (SELECT CAST(sum(p.revenue) AS DECIMAL(32,2)) FROM cm p
         WHERE p.city = cur.city AND p.month BETWEEN cur.month - INTERVAL 2 MONTH AND cur.month) AS rolling_3m_revenue
FROM cm cur
