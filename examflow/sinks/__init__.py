"""Writers: prediction folders, batch-keyed logs, topics and compaction."""
