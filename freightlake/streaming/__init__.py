"""Streaming and incremental jobs: live current phase per order, change-feed merges and
append-only incremental mirrors that resume cleanly after a stop."""
