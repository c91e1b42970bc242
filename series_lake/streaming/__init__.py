"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder. ``writer`` returns the configured stream
writer, which can be started with any trigger, and ``read`` returns the stored result at any time.

No job sets a watermark, because data can arrive days late and must still be included. State
therefore grows with the number of keys; on a cluster, use the RocksDB state store.
"""
