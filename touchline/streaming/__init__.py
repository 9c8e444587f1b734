"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, so late-arriving leads and contracts are never dropped.
"""
