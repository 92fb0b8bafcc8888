"""Data sources and sinks: feeds, landed text files, stored tables and scratch storage."""
