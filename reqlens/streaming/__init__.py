"""Structured Streaming jobs: ingest, incremental aggregates, refreshed boards, registry edits.

Every job keeps a checkpoint, so a stop followed by a restart neither loses
nor repeats input. Sinks that upsert are idempotent per micro-batch id, so a
batch replayed after a failure writes the same result again.
"""
