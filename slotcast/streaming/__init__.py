"""Tables that Structured Streaming keeps up to date as polls arrive."""
