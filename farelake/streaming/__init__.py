"""Structured Streaming over trip messages: transforms, batch-id sinks, the runner and the stream jobs."""
