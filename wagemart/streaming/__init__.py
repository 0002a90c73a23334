"""Structured Streaming jobs for incoming survey responses.

Each job stores its output and checkpoint under one target folder and resumes from the checkpoint
when restarted with the same target. No job uses a watermark, so late data is never dropped.
"""
