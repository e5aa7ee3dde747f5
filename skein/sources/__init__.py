"""Readers and writers: text lines and offsets, delimited files, SequenceFiles, compaction,
fan-out writes, the message log with its offset ledger, and day-partitioned message tables."""
