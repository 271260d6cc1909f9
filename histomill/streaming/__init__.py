"""Structured Streaming jobs that update tables as files arrive and resume from checkpoints."""
