"""Structured Streaming jobs.

Each function returns unstarted stream writers with their checkpoint location set. Pass them to ``run_available_now``
to process the available data and stop, or set your own trigger. No job uses a watermark, because rows arrive
days late and must not be dropped. A job's tables and its checkpoint must be kept in sync.
"""
