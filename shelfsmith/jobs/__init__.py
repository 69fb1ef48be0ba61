"""Batch jobs. Each reads a ``Warehouse`` or an upstream job's files and writes to an output directory."""
