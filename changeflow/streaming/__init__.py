"""Shared components for streaming jobs: supervision, startup and deduplication."""
