"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because late data is always accepted: results never depend on arrival
order or batch boundaries. Each job stores its checkpoint and tables in one directory. When
restarted on that directory, it resumes without losing or duplicating rows.
"""
