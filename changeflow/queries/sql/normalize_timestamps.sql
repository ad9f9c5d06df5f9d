SELECT booking_id,
       timezone('Asia/Shanghai', created_at)::VARCHAR AS shanghai_text,
       timezone('America/Los_Angeles', created_at)::VARCHAR AS los_angeles_text
FROM bookings
