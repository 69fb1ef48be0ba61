"""Structured Streaming jobs that update tables incrementally as files arrive in a landing directory.

Rows can arrive months late and must not be dropped. When a row affects only its own week, the target table
therefore serves as the state: each micro-batch is aggregated and merged into the affected partitions. When a
row can affect any week, ``sku_histories`` uses Spark's state store. Watermarks are used only to bound state in
``interval_join`` and to trigger timeouts in ``overdue``. The batch operators are reused unchanged.
"""
