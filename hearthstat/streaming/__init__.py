"""Structured Streaming jobs that update tables incrementally as files arrive.

Each run processes the files added since the previous run and then stops, so it can be scheduled
as often as needed. No job uses a watermark: restated prices arrive years late and must still be
processed.
"""
