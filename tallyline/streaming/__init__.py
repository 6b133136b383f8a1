"""Streaming versions of the analyses, with saved state and restartable sinks."""
