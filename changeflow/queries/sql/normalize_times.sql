SELECT booking_id,
       make_timestamp(if(start_micros BETWEEN 0 AND 86399999999, start_micros, NULL))::TIME::VARCHAR AS start_text,
       coalesce(start_micros NOT BETWEEN 0 AND 86399999999, false) AS out_of_range
FROM bookings
