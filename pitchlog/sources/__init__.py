"""Readers and writers: project tables, page scans, the event stores and JDBC."""
