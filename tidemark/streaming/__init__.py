"""The sync and mart jobs driven by Structured Streaming.

Each stream reads its input table as files and hands every micro-batch to
``foreachBatch``, which folds it into stored tables with the same operators the batch
jobs use.  Progress lives in the stream's checkpoint location; the stored tables are
updated idempotently, so a micro-batch replayed after a failure changes nothing.
"""
