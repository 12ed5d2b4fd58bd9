"""End-to-end jobs over a retail chain's source data, grouped by subject area.

A job is a function of ``(spark, source)`` that returns its result. Jobs that write tables also take a
``target`` directory; rerunning with the same target resumes or refreshes the existing tables.
"""
