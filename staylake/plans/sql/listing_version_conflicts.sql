WITH v AS (
    SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night,
           count(*) AS n
    FROM raw_listings WHERE listing_id IS NOT NULL GROUP BY ALL
), per AS (
    SELECT listing_id, sum(n) AS n_rows, count(*) AS n_versions, count(DISTINCT host_id) AS n_hosts, min(host_id) AS kept_host_id
    FROM v GROUP BY 1
)
SELECT per.listing_id, CAST(per.n_rows AS BIGINT) AS n_rows, CAST(per.n_versions AS BIGINT) AS n_versions,
       CAST(per.n_hosts AS BIGINT) AS n_hosts, per.kept_host_id,
       per.kept_host_id IS NULL OR (SELECT count(*) FROM v WHERE v.listing_id = per.listing_id AND v.host_id = per.kept_host_id) >= 2 AS tied_first
FROM per WHERE per.n_versions >= 2
