SELECT listing_id, created_at AS valid_from,
       lead(created_at) OVER later AS valid_to, lead(created_at) OVER later IS NULL AS is_current,
       host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night
FROM (
    SELECT *, lag(state) OVER (PARTITION BY listing_id ORDER BY created_at) AS earlier_state,
           row_number() OVER (PARTITION BY listing_id ORDER BY created_at) AS place
    FROM (
        SELECT *, row(host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night) AS state
        FROM (
            SELECT listing_id, created_at, host_id, property_type, room_type, city, country,
                   CAST(accommodates AS INTEGER) AS accommodates, CAST(bedrooms AS INTEGER) AS bedrooms,
                   CAST(round(bathrooms, 0) AS INTEGER) AS bathrooms, CAST(round(price_per_night, 2) AS DECIMAL(10,2)) AS price_per_night
            FROM raw_listings WHERE listing_id IS NOT NULL AND created_at IS NOT NULL
        )
        QUALIFY row_number() OVER (PARTITION BY listing_id, created_at ORDER BY
            host_id NULLS LAST, property_type NULLS LAST, room_type NULLS LAST, city NULLS LAST, country NULLS LAST,
            accommodates NULLS LAST, bedrooms NULLS LAST, bathrooms NULLS LAST, price_per_night NULLS LAST) = 1
    )
)
WHERE place = 1 OR state IS DISTINCT FROM earlier_state
WINDOW later AS (PARTITION BY listing_id ORDER BY created_at)
