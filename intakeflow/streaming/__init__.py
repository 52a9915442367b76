"""Structured Streaming versions of the intake and call jobs, resumable from their checkpoints."""
