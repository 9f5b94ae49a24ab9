"""Approximate statistics from mergeable sketches, for profiling data too large to count exactly."""
