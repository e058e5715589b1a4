"""Structured Streaming over the contract message topic.

The topic is Kafka in production; a directory (or file) of Parquet rows with
the Kafka source's columns stands in for it in replays and tests. All jobs
checkpoint their progress, never use a watermark (registration days may be
weeks old and must still count) and write through replay-safe sinks.
"""
