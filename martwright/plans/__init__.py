"""Jobs: the warehouse's load, check, backfill and replication runs."""
