"""Jobs over the staging tables: export, reconciliation, report loads and syncs."""
