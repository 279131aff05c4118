SELECT * FROM stg_hosts
