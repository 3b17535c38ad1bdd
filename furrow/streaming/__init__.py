"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive years late and must still be processed, so no job sets a watermark, and state grows with the number of
keys. State is stored off-heap in RocksDB unless the session configures another state store provider.
"""
