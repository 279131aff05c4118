SELECT is_superhost AS flag_text, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT host_id) AS BIGINT) AS n_hosts,
       COALESCE(is_superhost IN ('true', 't', '1'), false) AS is_superhost
FROM raw_hosts GROUP BY 1
