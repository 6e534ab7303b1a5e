"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes streaming DataFrames and an output folder, which also holds its checkpoint. By default a job
processes all available data and returns its table; rerun it to resume from the checkpoint. Set ``every`` to a
trigger interval, such as "1 minute", to keep it running. No job uses a watermark, because late-arriving rows
must never be dropped.
"""
