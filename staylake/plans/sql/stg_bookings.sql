SELECT * FROM stg_bookings
