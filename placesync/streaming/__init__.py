"""The daily sync as a Structured Streaming query."""
