SELECT booking_id, 'r' AS op,
       (SELECT snapshot_seq FROM source_tables WHERE full_name = 'campus.bookings') AS seq,
       list_count([booking_id::VARCHAR, booked_on, due_days, start_micros, local_at, created_at,
                   legacy_day, fee::VARCHAR, paid::VARCHAR, note])::INT AS n_fields,
       booked_on, due_days, start_micros, local_at, created_at, legacy_day, fee
FROM (
  SELECT * REPLACE (
    booked_on::VARCHAR AS booked_on,
    (DATE '1970-01-01' + if(due_days BETWEEN -719162 AND 2932896, due_days, NULL))::VARCHAR AS due_days,
    make_timestamp(if(start_micros BETWEEN 0 AND 86399999999, start_micros, NULL))::TIME::VARCHAR AS start_micros,
    local_at::VARCHAR AS local_at,
    timezone('Asia/Shanghai', created_at)::VARCHAR AS created_at
  )
  FROM bookings
)
