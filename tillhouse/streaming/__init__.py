"""Structured Streaming jobs that keep the warehouse and live metrics up to date.

Exports can arrive weeks late and must never be dropped, so these jobs set no watermark. Each job
stores its checkpoint and output in one directory and resumes from there on restart.
"""
