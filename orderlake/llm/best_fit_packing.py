"""Best-two-fit packing of sized items into bins, and of whole documents into training sequences.

Each bin is filled greedily with the largest items that still fit. Then its smallest item
gives way to two unpacked ones if those fill the widened gap more tightly.

The packing is global, yet no task or driver sees all items: it depends only on how many
items there are of each size. That histogram has at most one entry for each size up to the
capacity, and bins with equal contents are planned once, with a count. Every item then
finds its place by its size and its running number among the items of that size.

Defined results: a null or empty text is the end id alone; repeated rows are items of their
own; a null key stays null; an empty table gives no rows; an item with a size that is null,
below 1 or above the capacity gets null places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from orderlake.llm.corpus import staged
from orderlake.llm.packing import WordTokenizer, default_tokenizer_path

CAPACITY = 4096
_ROWS = 200
_RANK_BITS = 48


def _largest_fitting(sizes: list[int], room: int) -> int:
    """Index of the largest of the ascending ``sizes`` within ``room``; -1 if none is."""
    return bisect_right(sizes, room) - 1


def _tighter_pair(sizes: np.ndarray, left: np.ndarray, room: int, beat: int) -> tuple[int, int] | None:
    """Two items with the greatest joint size within ``room``, if that exceeds ``beat``.

    ``left`` counts the items of each of the ascending ``sizes``; of equal sums the one with
    the largest item wins.
    """
    larger = np.flatnonzero((left > 0) & (sizes < room))
    if not len(larger):
        return None
    free = sizes[larger]
    partner = np.searchsorted(free, room - free, side="right") - 1
    own = np.arange(len(free))
    partner = np.minimum(partner, own)
    partner = np.where((partner == own) & (left[larger] < 2), partner - 1, partner)
    sums = np.where(partner >= 0, free + free[partner], 0)
    best = len(sums) - 1 - int(sums[::-1].argmax())
    return (int(free[best]), int(free[partner[best]])) if sums[best] > beat else None


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Best-two-fit bins for ``histogram`` (items of each size), as (bins, items of each size in one).

    A bin is repeated while its items last, so the plan grows with the number of different
    sizes and not with the number of items.
    """
    left = {size: count for size, count in histogram.items() if count > 0}
    sizes = sorted(left)
    plan = []
    while sizes:
        room, taken = capacity, {}
        at = _largest_fitting(sizes, room)
        while at >= 0:
            size = sizes[at]
            taken[size] = min(room // size, left[size])
            room -= size * taken[size]
            at = min(at - 1, _largest_fitting(sizes, room))
        needed = dict(taken)
        if room:
            smallest = size
            free = np.array([left[s] - taken.get(s, 0) for s in sizes])
            pair = _tighter_pair(np.array(sizes), free, room + smallest, smallest)
            if pair:
                taken[smallest] -= 1
                for size in pair:
                    taken[size] = taken.get(size, 0) + 1
                    needed[size] = max(needed.get(size, 0), taken[size])
                taken = {size: count for size, count in taken.items() if count}
        bins = 1 + min((left[size] - needed[size]) // count for size, count in taken.items())
        plan.append((bins, taken))
        for size, count in taken.items():
            left[size] -= bins * count
            if not left[size]:
                del left[size]
                sizes.remove(size)
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """The plan as sorted rows: first item's size and number, items a bin, first bin, offset.

    A row covers consecutive items of one size: ``items a bin`` of them in each bin.
    """
    rows, used, first_bin = [], {}, 0
    for bins, taken in plan:
        offset = 0
        for size, count in sorted(taken.items(), reverse=True):
            number = used.get(size, 0)
            rows.append(((size << _RANK_BITS) + number, count, first_bin, offset))
            used[size] = number + bins * count
            offset += size * count
        first_bin += bins
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(items: DataFrame, size: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``items`` with the ``sequence_id`` of each one's bin and its ``offset`` there.

    Bins are numbered from 0, and offsets have no gaps. Columns of these names are replaced.
    """
    # Stored with their ids, since another run could number the rows otherwise. A block is what one task stored.
    fits = F.col("item")[size].between(1, capacity)
    sized = staged(items.select(F.struct("*").alias("item"), F.monotonically_increasing_id().alias("id")).withColumn(
        "size", F.when(fits, F.col("item")[size]).otherwise(0).cast("int")), "sized-items")
    sized = sized.withColumn("block", F.shiftright("id", 33))
    blocks = staged(sized.filter("size > 0").groupBy("size", "block").agg(F.count("*").alias("n")), "size-counts")
    counts = blocks.groupBy("size").agg(F.sum("n").alias("n")).collect()  # one row a size, so at most `capacity`
    places = _places(plan_bins({row["size"]: row["n"] for row in counts}, capacity))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def placed(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        value = (sizes.to_numpy(dtype=np.int64) << _RANK_BITS) + numbers.fillna(0).to_numpy(dtype=np.int64)
        key, per_bin, first_bin, offset = places[np.searchsorted(places[:, 0], value, side="right") - 1].T
        nth = value - key
        found = pd.DataFrame({"sequence_id": first_bin + nth // per_bin, "offset": offset + nth % per_bin * sizes})
        return found.astype("Int64").mask(sizes == 0)

    earlier = F.sum("n").over(Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = blocks.select("size", "block", F.coalesce(earlier, F.lit(0)).alias("before"))
    if not len(places):
        return items.withColumns({name: F.lit(None).cast("long") for name in ("sequence_id", "offset")})
    number = F.row_number().over(Window.partitionBy("size", "block").orderBy("id")) - 1
    found = sized.withColumn("number", number).join(before, ["size", "block"], "left").select(
        "item", placed("size", F.col("before") + F.col("number")).alias("place"))
    kept = [F.col("item")[name].alias(name) for name in items.columns if name not in ("sequence_id", "offset")]
    return found.select(*kept, "place.*")


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_path: str | None = None,
                 end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Each text's tokens and an end id, whole if they fit a sequence, else cut at its capacity.

    Returns key, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids). The tokenizer file is read where this is called and
    sent along with the tasks.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select(F.col(key).alias("key"), text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, width = WordTokenizer(definition), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                found = []
                texts = [value or "" for value in rows.column(1).to_pylist()]
                for name, ids in zip(rows.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    found += [(name, at // width, at // 4, min(width, len(ids) - at) // 4, ids[at:at + width])
                              for at in range(0, len(ids), width)]
                types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types)],
                                                 names=["key", "piece", "start", "length", "tokens"])

    kind = docs.schema["key"].dataType.simpleString()
    pieces = docs.mapInArrow(cut, f"key {kind}, piece int, start long, length long, tokens binary")
    return pieces.withColumnRenamed("key", key)
