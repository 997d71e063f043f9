"""Structured Streaming jobs over the exam topic.

Every job is one streaming query with one checkpoint. Repeated deliveries
of a log position are dropped with streaming de-duplication on (partition,
offset) (RocksDB state by default), and every output is either a
file sink (exactly once through its commit log) or a ``foreachBatch``
writer that replaces the folder of its batch id, so a retried batch never
adds lines twice.
"""
