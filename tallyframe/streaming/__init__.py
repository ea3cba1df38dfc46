"""Structured Streaming jobs.

Every stream reads a folder of Parquet files with a fixed schema and keeps its
progress and state in a checkpoint folder, so a stop and restart neither loses
nor repeats input.  Outputs go through ``foreachBatch`` into folders keyed by
batch id, written in overwrite mode: a batch replayed after a failure rewrites
its own folder instead of adding rows twice.
"""
