"""Incremental ingestion of arriving feed files with Structured Streaming.

The stream's rows are raw feed lines.  Each micro-batch is handled by a
``foreachBatch`` function that writes its output under a folder named for the
batch id, replacing that folder if the batch is replayed after a failure; the
streaming checkpoint records which batches are complete.  Together this makes
every output exactly-once across restarts, whatever the batch sizes.
"""
