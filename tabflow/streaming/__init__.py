"""Structured Streaming jobs that resume from a checkpoint without data loss or duplicates."""
