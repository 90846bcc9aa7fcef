"""End-to-end jobs that write tables: raw build and load, report build and refresh, fan-out."""
