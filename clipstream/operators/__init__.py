"""Reusable DataFrame operators.

* ``aggregates``: 64-bit totals, zero-floored maxima, means.
* ``windows``: the bucketed trailing event-time window.
* ``prefix``: running sums and maxima, split into range blocks when large.
* ``micro_batch``: first arrivals, per-batch watermarks, late flags, running changelogs.
* ``joins``: lookups broadcast only behind a row-count check.
* ``upsert``: keyed snapshot tables (latest-wins upsert, insert-if-absent).
* ``sinks``: source tags, record and line writers, labelled taps.
* ``custom``: user-supplied combiners, accumulators, row functions and frame functions.
"""
