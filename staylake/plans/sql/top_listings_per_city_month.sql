SELECT * FROM (
    SELECT d.city, m.performance_month, m.listing_id, m.total_monthly_gross_revenue AS revenue,
           CAST(rank() OVER (PARTITION BY d.city, m.performance_month
                             ORDER BY m.total_monthly_gross_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
    FROM fct_monthly_listing_performance m JOIN dim_listings d ON m.listing_id = d.listing_id
    WHERE d.city IS NOT NULL AND m.performance_month IS NOT NULL
) WHERE revenue_rank <= 3
