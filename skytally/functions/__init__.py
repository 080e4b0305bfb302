"""Column expressions for geometry, local time, missing-value markers and lenient JSON parsing."""
