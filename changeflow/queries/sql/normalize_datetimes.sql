SELECT booking_id, local_at::VARCHAR AS local_text FROM bookings
