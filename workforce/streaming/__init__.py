"""The candidate topic as a Structured Streaming source, and its sinks."""
