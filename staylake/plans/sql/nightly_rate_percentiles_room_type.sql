WITH r AS (
    SELECT room_type, price_per_night,
           row_number() OVER (PARTITION BY room_type ORDER BY price_per_night) AS rk,
           count(*) OVER (PARTITION BY room_type) AS n
    FROM dim_listings WHERE price_per_night IS NOT NULL
)
SELECT room_type, CAST(max(n) AS BIGINT) AS n_listings, min(price_per_night) AS min_price,
       min(price_per_night) FILTER (WHERE rk >= ceil(0.5 * n)) AS median_price,
       min(price_per_night) FILTER (WHERE rk >= ceil(0.9 * n)) AS p90_price,
       max(price_per_night) AS max_price
FROM r GROUP BY 1
