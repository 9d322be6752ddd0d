"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal and that no
neighbouring word extends.  Runs are found with a suffix automaton: each of its states
stands for word sequences that end at the same places, and the states on the way from a
prefix of the text to the root are all sequences that end there.  The prefixes are read
in order, and each marks its way with the place where it ends.  Before that, the way
consists of segments that earlier prefixes marked.  A segment marked at place e, whose
longest sequence has L words, says that the last L words here and at e are the same and
differ before.  If e is at most L words back, the two copies touch or overlap: the words
since then form a repetition with that period, which goes on as long as the prefixes say so.

Marks are kept as in a link-cut tree, a splay tree for each segment, so that the long ways
of repetitive texts cost a logarithm and not their length.

Few texts repeat themselves.  A run makes the same few words come back soon, one window
after the other; only stretches where that happens get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.word_hashes import BASE, rolled

Run = tuple[int, int, int]


def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest sequences of all states, and the state of each prefix.

    State 1 is the root; 0 stands for none.
    """
    after: list[dict[int, int]] = [{}, {}]
    link, longest, prefixes = [0, 0], [0, 0], []
    last = 1
    for n, code in enumerate(codes, 1):
        new = len(link)
        after.append({})
        link.append(1)
        longest.append(n)
        state = last
        while state and code not in after[state]:
            after[state][code] = new
            state = link[state]
        if state:
            found = after[state][code]
            if longest[found] == longest[state] + 1:
                link[new] = found
            else:
                part = len(link)
                after.append(after[found].copy())
                link.append(link[found])
                longest.append(longest[state] + 1)
                link[found] = link[new] = part
                while state and after[state].get(code) == found:
                    after[state][code] = part
                    state = link[state]
        prefixes.append(new)
        last = new
    return link, longest, prefixes


def _repetitions(codes: list[int]) -> Iterator[Run]:
    """All runs of two periods or more as (start, length, period)."""
    up, longest, prefixes = _automaton(codes)
    left, right, marked = [0] * len(up), [0] * len(up), [0] * len(up)

    def splay(node: int) -> None:
        """Bring a state to the top of its segment's tree; the mark is kept at the top."""
        parent = up[node]
        while parent and (left[parent] == node or right[parent] == node):
            top = up[parent]
            double = top and (left[top] == parent or right[top] == parent)
            marked[node] = marked[top if double else parent]
            turns = (parent, node) if double and (left[top] == parent) == (left[parent] == node) else (node, node) if double else (node,)
            for child in turns:
                parent = up[child]
                above = up[parent]
                if left[parent] == child:
                    inner = left[parent] = right[child]
                    right[child] = parent
                else:
                    inner = right[parent] = left[child]
                    left[child] = parent
                if inner:
                    up[inner] = parent
                up[parent], up[child] = child, above
                if left[above] == parent:
                    left[above] = child
                elif right[above] == parent:
                    right[above] = child
            parent = up[node]

    ends: dict[tuple[int, int], int] = {}
    for here, state in enumerate(prefixes, 1):
        below = 0
        while state:
            splay(state)
            before, common = marked[state], longest[state]
            if before and here - before <= common:
                ends[before - common, here - before] = here
            if right[state]:
                marked[right[state]] = before
            right[state] = below
            below, state = state, up[state]
        marked[below] = here
    return ((start, end - start, period) for (start, period), end in ends.items())


def _suspects(codes: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which there are no runs; no run crosses their ends.

    A run of period q holds windows of ``size`` words that were there at most q words
    earlier, so many in a row that q is bounded by their number.
    """
    size = min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1))
    windows = rolled((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE), size)
    order = np.argsort(windows, kind="stable")
    back = np.full(len(windows), len(codes))
    same = windows[order[1:]] == windows[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    near = back < len(codes)
    for _ in range(4):
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        longest_period = (last - first + size - 1) // (least_periods - 1)
        near[near] = back[near] <= np.repeat(longest_period, last - first)
    found: list[tuple[int, int]] = []
    for start, end in zip(np.maximum(first - longest_period, 0).tolist(), (last + size - 1).tolist()):
        while found and start < found[-1][1]:
            start = min(start, found.pop()[0])
        found.append((start, end))
    return found


def runs_of(words: list[bytes], least_words: int = 6, least_periods: int = 4) -> list[Run]:
    """The runs (start, length, period) of a word list, by start and then by period.

    ``period`` is the smallest one; a run has at least ``least_words`` words and
    ``least_periods`` periods (two or more).
    """
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    runs = []
    for start, end in _suspects(np.array(codes, np.int64), least_words, least_periods):
        found = _repetitions(codes[start:end])
        runs += [(start + s, n, q) for s, n, q in found if n >= max(least_words, least_periods * q)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: its first period stays, unless another run drops it."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(change[:-1].cumsum() == 0)] if runs else words


def periodic_runs(text: Column, least_words: int = 6, least_periods: int = 4) -> Column:
    """A struct of a text's runs (start, length, period), in words, and the text without the repeated words.

    Words stand between white space; ``collapsed`` joins those that stay by one space.
    Null and empty texts have no runs and collapse to an empty text.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = runs_of(words, least_words, least_periods)
            found = [{"start": s, "length": n, "period": q} for s, n, q in runs]
            rows.append((found, b" ".join(collapsed(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)


def collapse_repetitions(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents with two columns more: ``runs`` and ``collapsed`` (see ``periodic_runs``).

    Columns of these names are replaced.  Every row is treated by itself, so repeated rows
    and rows without an id stay as they are.
    """
    found = docs.withColumn("_found", F.explode(F.array(periodic_runs(F.col(text_column), **options))))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def summarised(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``collapse_repetitions``: how many runs it has, the one repeated most often, and digests.

    Of runs repeated equally often (length divided by period), the first one and then the
    one with the shortest period counts; a text without runs has nulls in its place.
    """
    more_often = lambda a, b: a.length * b.period > b.length * a.period
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more_often(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    digest = F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
    return found.select(id_column, "runs", "collapsed", best.alias("_best"), digest.alias("runs_sha256")).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.floor(F.expr("1000 * _best.length div _best.period")).alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
