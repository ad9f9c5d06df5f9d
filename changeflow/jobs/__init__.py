"""Restartable jobs that connect a source, operators and a sink."""
