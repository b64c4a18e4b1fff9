"""Structured Streaming jobs. Each processes all available data in its feed and then stops.

When rerun with the same ``out_dir``, a job resumes from its checkpoint without data loss or
duplicates, so it can be scheduled as often as fresh results are needed.
"""
