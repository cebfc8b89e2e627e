"""Structured Streaming versions of the snapshot refresh and the vote collector.

Both read their input table as a stream of Parquet files and keep the target table
current with ``foreachBatch``. Every micro-batch is first logged under its batch id (an
idempotent overwrite), then only the branch days or polls it touches are recomputed from
everything logged so far and their ``menu_date`` partitions rewritten. A batch replayed
after a crash therefore rewrites the same rows, and the final table equals the batch job
over the whole input, whatever the batching or order of arrival.
"""
