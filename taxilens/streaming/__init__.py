"""Structured Streaming: trip files as streams, exactly-once sinks and running reports."""
