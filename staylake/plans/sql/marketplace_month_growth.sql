WITH m AS (
    SELECT CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month,
           CAST(sum(total_gross_revenue) AS DECIMAL(22,2)) AS total_revenue
    FROM confirmed_bookings
    WHERE booking_date IS NOT NULL
    GROUP BY 1
)
SELECT cur.month, cur.total_revenue, prev.total_revenue AS prev_revenue,
       CAST(cur.total_revenue - prev.total_revenue AS DOUBLE) / nullif(CAST(prev.total_revenue AS DOUBLE), 0) * 100 AS growth_pct
FROM m cur LEFT JOIN m prev ON prev.month = cur.month - INTERVAL 1 MONTH
