"""Writers of the stored tables: sales, segments, metrics, statuses and
quarantine, each idempotent under replay."""
