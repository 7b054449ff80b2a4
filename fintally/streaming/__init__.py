"""Streaming versions of marts that must stay current as raw rows arrive."""
