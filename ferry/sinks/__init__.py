"""Writers: dated manifests, flagged inventories, side tables, audit logs and packages."""
