"""Readers and writers for dumps, snapshot files, the topic, the flight table and results."""
