"""Structured Streaming jobs: feature join, serving, live leaderboard, ingest."""
