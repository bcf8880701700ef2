"""Streaming jobs that process extract files as they arrive and resume from checkpoints."""
