"""Incremental jobs over landing folders, restartable from their checkpoints."""

__all__ = [
]
