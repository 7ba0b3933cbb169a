"""History derived from the change feeds: row versions, point-in-time snapshots and lifecycles."""
