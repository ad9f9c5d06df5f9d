SELECT booking_id,
       if(year(booked_on) BETWEEN 1 AND 9999, booked_on::VARCHAR, NULL) AS booked_text,
       (DATE '1970-01-01' + if(due_days BETWEEN -719162 AND 2932896, due_days, NULL))::VARCHAR AS due_text,
       legacy_day AS legacy_text
FROM bookings
