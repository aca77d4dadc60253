"""Structured Streaming jobs that keep stored tables current from arriving data.

State lives in Parquet tables, not in the stream's state store: each micro-batch merges into
the tables and recomputes only what it touched, so replaying a batch or restarting from the
checkpoint neither loses nor doubles anything.
"""
