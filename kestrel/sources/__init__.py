"""Readers of raw inputs (price files, posts, search responses, key/value lines) and sinks."""
