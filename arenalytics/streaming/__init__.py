"""Incremental jobs: play-log ingestion, live attendance and catalogue upserts.

Each job reads new files from a landing folder with Structured Streaming,
keeps its progress in a checkpoint folder and can be stopped and restarted
without losing or repeating input.
"""
