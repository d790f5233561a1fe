"""End-to-end jobs: read the tables, compute a report, write what must be written."""
