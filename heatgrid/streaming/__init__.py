"""Structured Streaming forms of the jobs.

Every stream reads a table folder incrementally, keeps its progress in a
checkpoint, and writes through ``foreachBatch`` with the same batch job the
batch form uses, made idempotent so a replayed micro-batch adds nothing.
"""
