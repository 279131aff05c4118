WITH f AS (
    SELECT listing_id, min(created_at) AS first_seen
    FROM raw_listings WHERE listing_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
), m AS (
    SELECT CAST(date_trunc('month', first_seen AT TIME ZONE 'UTC') AS TIMESTAMP) AS month, CAST(count(*) AS BIGINT) AS new_listings
    FROM f GROUP BY 1
)
SELECT month, new_listings, CAST(sum(new_listings) OVER (ORDER BY month) AS BIGINT) AS cumulative_listings FROM m
