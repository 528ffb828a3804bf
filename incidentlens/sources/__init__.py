"""Readers and writers: the landed feed, the versioned incident store, zones, CSV and JDBC."""
