"""Structured Streaming jobs that incrementally update stored tables as files arrive.

These jobs use no watermarks, because sales can arrive months late and must still be counted. Unless
a job documents otherwise, results are independent of batch boundaries, arrival order and restarts.
"""
