"""Runs of repeated words: stretches in which a group of words follows itself again and again.

A run is a maximal stretch of words with a smallest period. Each run contains a Lyndon root:
a word sequence smaller than all its own endings, as long as the period, under the order of
words or its reverse. The first phase of Baier's suffix sorter groups positions by the
longest such sequence that starts there, which is all that is needed of it here: done under
both orders, it names every possible root. Roots that are followed by their own copy are
extended to both sides through longest common extensions.

Only words whose neighbour pairs recur often enough to lie in a long run are searched; in
ordinary prose there are hardly any.

Defined results: a null, empty or blank text has no words and no runs; repeated rows each
get their own result; other columns are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_ROWS = 200
_KNOWN_WORDS = 500_000

Run = tuple[int, int, int]  # start, length, period


def lyndon_lengths(ranks: list[int], letters: int) -> list[int]:
    """Length of the longest Lyndon word that starts at each position of ``ranks``.

    Baier's first phase: positions are grouped by the sequence known to start there, at
    first one letter. Groups are taken from the greatest down. Each member hands its
    sequence to the nearest position to its left that is in a lower group; positions of one
    group that were handed equally many form a new group right above their old one.
    """
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(letters)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group = list(ranks)
    width = [1] * letters
    lower, upper = list(range(-1, letters - 1)), list(range(1, letters + 1))
    left = list(range(-1, n - 1))
    lengths = [0] * n
    top = letters - 1
    while top >= 0:
        current = [i for i in members[top] if group[i] == top]
        size = width[top]
        for i in current:
            lengths[i] = size
        handed: dict[int, int] = {}
        for i in current:
            j = left[i]
            while j >= 0 and lengths[j]:
                j = left[j]
            left[i] = j
            if j >= 0:
                handed[j] = handed.get(j, 0) + 1
        moved = defaultdict(list)
        for j, times in handed.items():
            moved[times, group[j]].append(j)
        members[top] = []
        for times, old in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[times, old])
            width.append(width[old] + times * size)
            for j in members[new]:
                group[j] = new
            lower.append(old)
            upper.append(above)
            upper[old] = lower[above] = new
        top = lower[top]
    return lengths


def common_extension(words: np.ndarray, first: int, second: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on, ``first`` being the smaller."""
    shared, step = 0, 16
    while second + shared < len(words):
        later = words[second + shared:second + shared + step]
        differs = words[first + shared:first + shared + len(later)] != later
        at = int(differs.argmax())
        if differs[at]:
            return shared + at
        shared += len(later)
        step *= 4
    return shared


def _runs_in(words: np.ndarray, min_length: int, min_copies: int) -> set[Run]:
    """The long runs of one stretch of words."""
    distinct, ranks = np.unique(words, return_inverse=True)
    n, backwards, found = len(words), words[::-1], set()
    for order in (ranks, len(distinct) - 1 - ranks):
        period = np.array(lyndon_lengths(order.tolist(), len(distinct)))
        start = np.flatnonzero(np.arange(n) + 2 * period <= n)
        period = period[start]
        copied = (words[start] == words[start + period]) & (words[start + period - 1] == words[start + 2 * period - 1])
        ends: dict[int, int] = {}
        for i, p in zip(start[copied].tolist(), period[copied].tolist()):
            if i + p <= ends.get(p, 0):
                continue  # a later root of the run found last
            after = common_extension(words, i, i + p)
            if after < p:
                continue
            before = common_extension(backwards, n - i - p, n - i)
            ends[p] = i + p + after
            length = before + p + after
            if length >= max(min_length, min_copies * p):
                found.add((i - before, length, p))
    return found


def find_runs(words: np.ndarray, min_length: int = 6, min_copies: int = 4) -> list[Run]:
    """Runs of at least ``min_length`` words and ``min_copies`` periods, by start and period.

    ``words`` holds a number for each different word. In such a run each pair of neighbours
    recurs, so stretches whose pairs occur too seldom in the text are left out first.
    """
    if min_copies < 3 or min_length < 2:
        raise ValueError("a run needs at least 3 periods and 2 words")
    if len(words) < max(min_length, min_copies):
        return []
    _, kind, times = np.unique(words[:-1].astype(np.int64) << 32 | words[1:], return_inverse=True, return_counts=True)
    frequent = np.concatenate(([False], times[kind] >= min_copies - 1, [False]))
    starts, ends = np.flatnonzero(frequent[1:] != frequent[:-1]).reshape(-1, 2).T
    found: set[Run] = set()
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end + 1 - start >= max(min_length, min_copies):
            found.update((start + i, length, p)
                         for i, length, p in _runs_in(words[start:end + 1], min_length, min_copies))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, each run reduced to its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 6,
                   min_copies: int = 4) -> DataFrame:
    """Per document: key, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    Words are separated by ASCII white space. Runs are ordered by start and period.
    """
    names = ["key", "runs", "collapsed"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = defaultdict(count().__next__)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                if len(numbers) > _KNOWN_WORDS:
                    numbers.clear()
                runs, collapsed = [], []
                for value in rows.column(1).to_pylist():
                    words = (value or b"").split()
                    coded = np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))
                    runs.append(find_runs(coded, min_length, min_copies))
                    collapsed.append(collapse(words, runs[-1]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], kind),
                     pa.array(collapsed, pa.string())], names=names)

    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    found = docs.mapInArrow(search, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("key", key)
