SELECT * FROM stg_listings
