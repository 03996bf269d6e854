"""Structured Streaming jobs.

Each function starts a query and returns it. ``every`` is the trigger interval; with ``None`` the
query processes all available data and stops. A restarted query resumes from its checkpoint.
"""
