"""Scans and sinks: tables, topics, landed CSV batches, snapshots and SQL tables."""
