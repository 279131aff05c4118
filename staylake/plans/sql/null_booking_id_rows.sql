SELECT * FROM fct_bookings WHERE booking_id IS NULL
