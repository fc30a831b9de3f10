"""Incremental versions of the catalog jobs on Structured Streaming.

Sources are folders where files land (fetch-log batches, export batches,
catalog API pages).  Progress lives in each query's checkpoint, so a query
stopped at any point resumes where it left off.  Results are kept as
versioned snapshots (see ``crosswalk.sources.snapshots``); every micro-batch
writes absolute values keyed by the result's key, so replaying a batch after
a failure rewrites the same rows and counts nothing twice.
"""
