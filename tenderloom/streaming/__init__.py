"""Structured Streaming versions of the batch jobs, reading new files as they arrive in input directories.

Each stream stores its output and checkpoints in one directory and resumes from those checkpoints on
restart. No stream uses a watermark: reports can arrive years late and must still be counted, so state is
retained for every key. On a cluster, use the RocksDB state store to keep that state off-heap.
"""
