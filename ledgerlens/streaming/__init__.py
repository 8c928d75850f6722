"""Incremental versions of the loads and audits, driven by Structured
Streaming over a landing table."""
