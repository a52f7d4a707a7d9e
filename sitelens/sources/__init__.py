"""Reading and writing the stored tables: event log, payloads, snapshots, erasure."""
