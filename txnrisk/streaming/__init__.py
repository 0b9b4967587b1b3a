"""Structured Streaming jobs, each defined as a set of outputs on a `StreamJob`."""
