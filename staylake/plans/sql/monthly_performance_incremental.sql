SELECT * FROM fct_monthly_listing_performance
