"""Structured Streaming jobs that keep graph tables current as the edge log grows."""
