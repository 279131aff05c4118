WITH b AS (
    SELECT CAST(booking_date AS DATE) AS booking_date,
           CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS arrival,
           CAST(ROUND(booking_amount, 2) AS DECIMAL(10,2)) + CAST(ROUND(cleaning_fee, 2) AS DECIMAL(10,2))
               + CAST(ROUND(service_fee, 2) AS DECIMAL(10,2)) AS gross
    FROM raw_bookings
    WHERE booking_date IS NOT NULL
), flagged AS (
    SELECT *, COALESCE(date_trunc('month', arrival) > date_trunc('month', booking_date), false) AS late FROM b
)
SELECT CAST(date_trunc('month', booking_date) AS TIMESTAMP) AS month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(sum(gross) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(CASE WHEN late THEN gross END) AS DECIMAL(22,2)) AS late_gross_revenue,
       CAST(sum(CASE WHEN late THEN gross END) AS DOUBLE) / nullif(CAST(sum(gross) AS DOUBLE), 0) * 100 AS late_share_pct
FROM flagged
GROUP BY 1
