"""Readers: staging tables, report pages, attachment envelopes, JSON pages, inventories."""
