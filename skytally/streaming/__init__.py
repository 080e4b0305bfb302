"""Structured Streaming jobs. Each resumes from its checkpoint folder without data loss or duplicates."""
