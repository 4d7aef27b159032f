"""Data sources and sinks: the CSV feed, stored tables and document collections."""
