"""DataFrame-to-DataFrame transformations over change logs, snapshots and topics."""
