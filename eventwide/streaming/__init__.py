"""The loads, refreshes and counts of the batch jobs, driven by Structured Streaming."""
