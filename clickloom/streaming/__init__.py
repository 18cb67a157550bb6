"""Shared infrastructure for streaming jobs: event time, checkpoints, outputs and backfills.

A job is a function ``start_x(job, stream, ...)`` that returns the running query. Choose a helper by use case:

- pass-through rows or tumbling window aggregates: ``job.start_output`` or ``job.start_routes``
- sliding windows: ``windows.start_sliding_report``, or ``windows.start_updating_report`` to emit early results
- a custom function over each window's rows: ``windows.start_window_function``
- per-key processing in event-time order: ``ordered.start_ordered_stream``, with ``job.keyed_table`` for state
- writing to a keyed table or a search index: ``upserts.start_upserts`` or ``documents.start_indexing``

``backfill.backfill`` runs any of them over stored logs.
"""
