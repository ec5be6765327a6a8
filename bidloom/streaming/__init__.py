"""Structured Streaming jobs that incrementally update stored tables.

Exports can arrive arbitrarily late, so none of the jobs uses a watermark. Their results do not
depend on arrival order, micro-batch boundaries or restarts.
"""
