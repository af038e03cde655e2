"""Structured Streaming jobs over arrival files as they land.

Every job keeps its progress and state in a checkpoint folder, so a restart
after a stop neither loses nor repeats rows, and writes through a sink that
is safe to replay: the Parquet file sink for appends, and whole-snapshot
overwrites from ``foreachBatch`` for running counts.
"""
