"""Structured Streaming jobs that keep the warehouse layers up to date.

Each job reads new input as a stream and hands every micro-batch to the same
batch functions the batch jobs use, through ``foreachBatch``.  Progress lives in
the stream's checkpoint; a micro-batch writes only into its own ``batch_id``
folders, so a batch the engine retries replaces its own output instead of
adding to it.  No job uses a watermark: a record of any age still updates its
session, because session states never expire.
"""
