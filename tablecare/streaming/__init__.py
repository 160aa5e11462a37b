"""Structured Streaming jobs: the folded maintenance log, current statistics and space alerts.

Each job reads a folder of Parquet files as a stream, keeps its state in
Spark's state store (checkpointed, so a restart resumes without loss or
doubles) and writes every micro-batch into a table partitioned by batch id
with dynamic partition overwrite, so a replayed batch replaces itself. The
current result is read from that table: per key, the row of its latest batch.
"""
