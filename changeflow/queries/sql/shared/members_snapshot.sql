SELECT snapshot_seq, snapshot_at FROM source_tables WHERE full_name = 'campus.members'
