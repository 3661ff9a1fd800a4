"""Structured Streaming versions of the jobs, which keep catalog tables up to date.

Rows can arrive days late and none may be dropped, which rules out watermarks. State is therefore
stored in the tables themselves, where it does not burden executors, and each micro-batch reads
and rewrites only the affected partitions. Each query checkpoints in its namespace and applies
every batch exactly once, even if the batch is interrupted and replayed.
"""
