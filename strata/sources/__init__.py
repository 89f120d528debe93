"""Readers and writers: declared-schema table scans, delimited text with quarantine,
CSV export, JDBC import and warehouse tables."""
