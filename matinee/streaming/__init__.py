"""Structured Streaming jobs.

Each job stores its checkpoint next to its output and resumes from it without losing or duplicating rows. No job uses
a watermark: log timestamps are too unreliable, and late events must still be counted.
"""
