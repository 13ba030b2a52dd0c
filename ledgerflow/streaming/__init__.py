"""Structured Streaming forms of the jobs: topic streams, stateful processors
(running count, enrichment) and resumable queries."""
