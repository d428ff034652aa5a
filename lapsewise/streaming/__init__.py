"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job owns a directory containing its tables and its ``checkpoint``. When restarted on the same directory, it resumes
without losing or duplicating rows. Late data is always accepted, so no job sets a watermark.
"""
