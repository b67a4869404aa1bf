"""Structured Streaming loads over a folder into which daily log files arrive."""
