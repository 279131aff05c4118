SELECT host_id, CAST(count(*) AS BIGINT) AS n_listings,
       CAST(count(*) FILTER (WHERE room_type = 'Private room') AS BIGINT) AS private_rooms,
       CAST(count(DISTINCT city) AS BIGINT) AS n_cities,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries
FROM dim_listings GROUP BY 1
