"""Structured Streaming jobs.

Messages can arrive weeks late and client clocks can be a year ahead, so any watermark would drop
valid rows. These jobs therefore set no watermark: late data updates previously stored results, and
the output does not depend on micro-batch boundaries or restarts.
"""
