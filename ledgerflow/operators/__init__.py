"""DataFrame operators: ordered scans, as-of lookups, windows, routing,
snapshots and audits.  Each takes and returns DataFrames."""
