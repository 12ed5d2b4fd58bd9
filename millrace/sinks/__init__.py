"""Table sinks: Parquet directories that are written to a staging location and published by a single rename.

Published data is never modified or deleted, so readers never see a partial write and a replay can detect its
earlier output.
"""
