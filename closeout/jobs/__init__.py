"""Jobs that write data: runs on a store, multi-run workflows, backups and source database operations."""
