WITH v AS (
    SELECT host_id, host_name, host_since, is_superhost, response_rate, count(*) AS n
    FROM raw_hosts WHERE host_id IS NOT NULL GROUP BY ALL
), per AS (
    SELECT host_id, sum(n) AS n_rows, count(*) AS n_versions, min(host_since) AS first_since
    FROM v GROUP BY 1
)
SELECT per.host_id, CAST(per.n_rows AS BIGINT) AS n_rows, CAST(per.n_versions AS BIGINT) AS n_versions,
       per.first_since IS NULL OR (SELECT count(*) FROM v WHERE v.host_id = per.host_id AND v.host_since = per.first_since) >= 2 AS tied_first
FROM per WHERE per.n_versions >= 2
