"""Table replication and change data capture (CDC): loads, merges and extracts."""
