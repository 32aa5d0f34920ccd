"""Readers and writers: landed feeds, staging, the warehouse tables and the audit log."""
