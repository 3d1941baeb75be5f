"""Structured Streaming jobs. Each job stores its checkpoint and tables under one root folder.

Restarting a job with the same root resumes it with exactly-once semantics. No job sets a
watermark, because late data must be processed regardless of its delay.
"""
