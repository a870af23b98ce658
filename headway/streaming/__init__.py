"""Streaming entry points: each takes a session, a source, its tables and a checkpoint."""
