"""Continuous versions of the jobs over files as they land.

Each job reads a landing folder with Structured Streaming's file source (one
file per micro-batch by default, in landing order) and applies a micro-batch
function through ``foreachBatch``. Every write of a micro-batch goes to a
folder keyed by its batch id and replaces only that folder, so replaying a
batch after a restart rewrites the same files: nothing is skipped (the
checkpoint records which files were taken) and nothing is applied twice.
"""
