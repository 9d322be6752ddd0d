"""Run user-supplied Python functions as distributed operators.

Four extension points, each mapped onto Spark so that data stays partitioned:

* ``combine_by_key``: a mergeable aggregate given as ``init``, ``combine`` and
  ``zero``.  Every task folds its rows into one partial per key (flushing when
  a task sees very many keys), and only the partials are shuffled and merged.
  A hot key therefore costs one partial per task, never one group in memory.
* ``accumulate_by_group``: an accumulator with ``init``, ``aggregate`` and
  ``complete`` and no merge step.  Rows are hash-partitioned and sorted by the
  group key, then folded as a stream, so a group is never held in memory.
* ``flat_map_rows``: a function from one row to zero or more rows.
* ``apply_to_trailing_frames``: a function from a trailing frame's sorted
  events to one row; Spark sorts the events by time bucket, and one pass per
  partition hands each frame over as array slices of its bucket.

The Python calls run inside Arrow-batched tasks and see plain Python values; built-in operators in this package never go through them.
"""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from clipstream.operators.windows import DEFAULT_BUCKET_MS, drop_copies_in_buckets, in_buckets

# A task emits its partials early once it holds this many distinct keys, which
# bounds its memory; the merge step accepts any number of partials per key.
PARTIAL_FLUSH_KEYS = 100_000


def _is_missing(v: Any) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _plain(v: Any) -> Any:
    return v.item() if hasattr(v, "item") else v


def _key_part(v: Any) -> Any:
    """A group-key value; not-a-number counts as missing."""
    return None if _is_missing(v) else v


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Rows as plain Python values: integers keep every digit and nulls are None."""
    return zip(*(column.to_pylist() for column in batch.columns))


def _arrow_schema(df: DataFrame, schema: StructType) -> pa.Schema:
    """The Arrow types in which Spark exchanges rows of ``schema``."""
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


def _batch(rows: Sequence[Sequence[Any]], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array([_plain(v) for v in c], f.type) for c, f in zip(columns, schema)], schema=schema)


def _as_type(t: DataType | str) -> DataType:
    return DataType.fromDDL(t) if isinstance(t, str) else t


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    init: Callable[[Any], Any],
    combine: Callable[[Any, Any], Any],
    zero: Callable[[], Any],
    result_name: str,
    result_type: DataType | str = "bigint",
) -> DataFrame:
    """Per key, ``zero()`` combined with ``init(v)`` of every non-null value.

    ``combine`` must be associative and commutative, as for any combiner: the
    result then does not depend on partitioning or order.  A key whose values
    are all null still gets a row, holding ``zero()``.
    """
    keys = list(keys)
    rtype = _as_type(result_type)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType([*key_fields, StructField("_partial", rtype, True)])
    out_schema = StructType([*key_fields, StructField(result_name, rtype, True)])

    partial_arrow, out_arrow = _arrow_schema(df, partial_schema), _arrow_schema(df, out_schema)

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, Any] = {}
        for batch in batches:
            for *key, v in _rows(batch):
                key = tuple(map(_key_part, key))
                if _is_missing(v):
                    acc.setdefault(key, None)
                    continue
                x = init(v)
                prev = acc.get(key)
                acc[key] = x if prev is None else combine(prev, x)
            if len(acc) >= PARTIAL_FLUSH_KEYS:
                yield _batch([(*k, v) for k, v in acc.items()], partial_arrow)
                acc.clear()
        if acc:
            yield _batch([(*k, v) for k, v in acc.items()], partial_arrow)

    def merge(group: pa.Table) -> pa.Table:
        result = zero()
        for *key, partial in _rows(group):
            if partial is not None:
                result = combine(result, partial)
        return pa.Table.from_batches([_batch([(*key, result)], out_arrow)])

    partial = df.select(*keys, value).mapInArrow(partials, partial_schema)
    return partial.groupBy(*keys).applyInArrow(merge, out_schema)


def accumulate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    *,
    init: Callable[[], Any],
    aggregate: Callable[[Any, Any], Any],
    complete: Callable[[Any], Any],
    result_name: str,
    result_type: DataType | str = "bigint",
) -> DataFrame:
    """Fold each group's rows with one accumulator: ``complete(aggregate(...aggregate(init(), r1)...))``.

    Rows are passed to ``aggregate`` as named tuples of every column of ``df``.
    Without a merge step a group is folded by a single task, but as a stream
    over sorted rows, so memory stays at one Arrow batch however big it is.
    """
    keys = list(keys)
    rtype = _as_type(result_type)
    out_schema = StructType([*[df.schema[k] for k in keys], StructField(result_name, rtype, True)])
    arrow = _arrow_schema(df, out_schema)
    columns = df.columns
    key_pos = [columns.index(k) for k in keys]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", columns, rename=True)
        current: tuple | None = None
        state: Any = None
        for batch in batches:
            out = []
            for row in map(row_type._make, _rows(batch)):
                key = tuple(_key_part(row[i]) for i in key_pos)
                if key != current:
                    if current is not None:
                        out.append((*current, complete(state)))
                    current, state = key, init()
                state = aggregate(state, row)
            if out:
                yield _batch(out, arrow)
        if current is not None:
            yield _batch([(*current, complete(state))], arrow)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(fold, out_schema)


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[Any], Iterable[Sequence[Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Union of ``fn(row)`` over all rows; ``fn`` gets a named tuple and yields output tuples."""
    out_schema = _as_type(schema)
    arrow, columns = _arrow_schema(df, out_schema), df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", columns, rename=True)
        for batch in batches:
            yield _batch([out for row in map(row_type._make, _rows(batch)) for out in fn(row)], arrow)

    return df.mapInArrow(run, out_schema)


def _group_starts(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Row positions where a new group (a change in any of ``cols``) begins, 0 included."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in cols:
        a = pdf[c].to_numpy()
        if n > 1:
            missing = pd.isna(a)
            differs = a[1:] != a[:-1]
            change[1:] |= np.where(missing[1:] & missing[:-1], False, differs | (missing[1:] != missing[:-1]))
    return np.nonzero(change)[0]


def apply_to_trailing_frames(
    df: DataFrame,
    *,
    time_ms: str,
    length_ms: int,
    order: Sequence[str],
    fn: Callable[[dict[str, np.ndarray]], dict],
    schema: StructType | str,
    keep: Sequence[str] = (),
    keys: Sequence[str] = (),
    bucket_ms: int | None = None,
    dedup_key: str | None = None,
) -> DataFrame:
    """One output row per event: ``keep`` columns plus ``fn(frame)`` over its trailing frame.

    The frame of an event at ``t`` holds the events of the same ``keys`` with
    times in ``(t - L, t]``, sorted by ``order`` (which starts with the time
    column).  ``fn`` receives it as a mapping from column name to a NumPy array
    (views, no copies) and returns a dict of the fields of ``schema`` that are
    not in ``keep``.

    Events are copied into the time buckets whose frames can contain them (as
    in the window operator), Spark sorts every partition by (keys, bucket,
    order), and one pass per partition folds the sorted stream group by group:
    a frame is a binary-searched slice of its group, and memory holds one group
    (one bucket of events) and one Arrow batch at a time.  ``dedup_key`` drops
    re-delivered copies of an id inside that same shuffle.
    """
    if list(order)[:1] != [time_ms]:
        raise ValueError("order must start with the time column")
    out_schema = _as_type(schema)
    keep, keys, order = list(keep), list(keys), list(order)
    fields = [f.name for f in out_schema.fields]
    result_fields = [f for f in fields if f not in keep]
    width = max(bucket_ms or DEFAULT_BUCKET_MS, length_ms)
    t = F.col(time_ms)
    copies = (
        df.where(t.isNotNull())
        .withColumn("_home", F.floor(t / F.lit(width)).cast("bigint"))
        .withColumn("_bucket", F.explode(F.sequence(F.col("_home"), F.floor((t + F.lit(length_ms - 1)) / F.lit(width)).cast("bigint"))))
    )
    group_cols = [*keys, "_bucket"]
    if dedup_key is not None:
        copies = drop_copies_in_buckets(copies, dedup_key, group_cols)
    else:
        copies = in_buckets(copies, group_cols)
    ordered = copies.sortWithinPartitions(*group_cols, *order)

    def frames_of(group: pd.DataFrame, out: dict) -> None:
        arrays = {c: group[c].to_numpy() for c in group.columns if c not in ("_home", "_bucket")}
        times = arrays[time_ms]
        lo = np.searchsorted(times, times - length_ms, side="right")
        hi = np.searchsorted(times, times, side="right")
        home = np.nonzero(group["_home"].to_numpy() == group["_bucket"].to_numpy())[0]
        for i in home:
            frame = {c: a[lo[i]: hi[i]] for c, a in arrays.items()}
            result = fn(frame)
            for k in keep:
                out[k].append(_plain(arrays[k][i]))
            for f in result_fields:
                out[f].append(_plain(result[f]))

    arrow = _arrow_schema(df, out_schema)

    def finished(out: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pd.DataFrame] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            pdf = batch.to_pandas(integer_object_nulls=True)
            out = {f: [] for f in fields}
            # A bucket may span many batches: its rows are joined once, when the next one begins.
            if pending and len(_group_starts(pd.concat([pending[-1].tail(1), pdf[:1], pdf[-1:]]), group_cols)) == 1:
                pending.append(pdf)
                continue
            if pending:
                pdf = pd.concat([*pending, pdf], ignore_index=True)
                pending = []
            starts = _group_starts(pdf, group_cols)
            bounds = [*starts.tolist(), len(pdf)]
            for a, b in zip(bounds[:-2], bounds[1:-1]):
                frames_of(pdf.iloc[a:b], out)
            pending.append(pdf.iloc[bounds[-2]:])
            if out[fields[0]]:
                yield finished(out)
        if pending:
            out = {f: [] for f in fields}
            frames_of(pd.concat(pending, ignore_index=True), out)
            if out[fields[0]]:
                yield finished(out)

    return ordered.mapInArrow(run, out_schema)


def register_row_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str) -> None:
    """Make a function callable by name in SQL: ``SELECT ... FROM t, LATERAL name(t.a, t.b) AS f``.

    ``fn`` gets one row's values and returns any number of rows with the columns of
    ``schema``.  A row for which it returns none does not appear.
    """

    class RowFunction:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, F.udtf(RowFunction, returnType=schema))
