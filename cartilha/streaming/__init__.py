"""Structured Streaming jobs over the measurement events.

Each job updates its tables incrementally, resumes from its checkpoint on restart, and produces the same result
regardless of batching, event order or late arrivals. No job uses a watermark, because assessment results arrive
days late and a watermark would drop them. Each micro-batch writes only what it changes.
"""
