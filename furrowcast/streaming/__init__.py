"""Structured Streaming jobs that incrementally update tables as files arrive.

Each `*_writer` function takes a stream and an output folder and returns a writer; the caller sets a
trigger and starts it. Checkpoints are stored in the output folder and every micro-batch is
idempotent, so restarts cause no data loss or duplicates. Late rows are never dropped, so the tables
converge to the output of the batch jobs.
"""
