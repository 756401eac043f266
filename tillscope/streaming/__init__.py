"""Structured Streaming jobs that incrementally update tables as rows arrive.

Rows can arrive months late and must still be counted, so these jobs set no watermark. State is stored in RocksDB.
"""
