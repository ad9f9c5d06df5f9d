SELECT id, seq AS from_seq, name, make_timestamp(epoch_us(changed_at)) AS valid_from,
       lead(seq) OVER w AS to_seq, make_timestamp(epoch_us(lead(changed_at) OVER w)) AS valid_to
FROM member_events
WINDOW w AS (PARTITION BY id ORDER BY seq)
QUALIFY NOT removed
