"""Structured Streaming jobs over the uplink feed: routing and projection,
per-meter consumption, Air frame events with last-known filling, and
watermarked 10-minute merging. Every job keeps its state and progress in a
checkpoint folder, so a stopped stream resumes without loss or repeats."""
