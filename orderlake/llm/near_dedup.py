"""Near-duplicate documents by MinHash signatures.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75, and groups are the connected components of these links.

1. Each text gives its shingle set's size and digest, the minima of many universal hash
   functions, and band keys over them. Documents with equal sets are one from here on.
2. In every bucket of equal band keys, members are compared with the bucket's least member
   only. Signatures sort out unlikely pairs, full shingle sets confirm the rest, and
   components join what is linked. A large group of copies costs one comparison a copy.
3. Only buckets that still hold several components are compared pair by pair, in blocks of
   bounded size. Signatures tell which members may have a partner in another component;
   these are compared on full sets inside the block's task, which returns only links that
   join components. So no step lists the pairs of a family, however many are nearly similar.

With 40 bands of 5 minima, a pair at the limit shares no bucket with a probability of 2e-5,
and a closer pair with less.

Defined results: words are split at ASCII white space and only A-Z is lower-cased; a text of
one to four words has its word sequence as its only shingle; a null or empty text, or a row
without a key, is linked with nothing; repeated keys count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.corpus import BATCH_SETTING, TEXT_BATCH, staged

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 5
SIMILARITY_PERCENT = 75
# Estimates from 200 minima stray by 0.03 at the limit; six times that loses no real pair.
LEAST_ESTIMATE = 0.57
BLOCK = 1_000

_CACHE_LIMIT = 500_000


def shingler() -> Callable[[str | None], np.ndarray]:
    """A function from a text to the sorted distinct 64-bit hashes of its shingles."""
    factors = np.random.default_rng(5).integers(1, 2 ** 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    cache: dict[bytes, int] = {}

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # on bytes, both touch ASCII alone
        if len(cache) > _CACHE_LIMIT:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = xxhash.xxh64_intdigest(word)
        codes = np.fromiter(map(cache.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(SHINGLE_WORDS, len(codes))
        if size == 0:
            return codes
        mixed = np.full(len(codes) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            mixed += codes[i:len(codes) - size + 1 + i] * factors[i]
        mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))

    return shingles


def hasher() -> Callable[[np.ndarray], np.ndarray]:
    """A function from shingles to the least value of each universal hash function."""
    random = np.random.default_rng(7)
    factor = random.integers(0, 2 ** 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 2 ** 32, (BANDS * ROWS, 1), dtype=np.uint32)

    def minima(shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(BANDS * ROWS, np.uint32(2 ** 32 - 1))
        for start in range(0, len(values), 256):
            hashed = factor * values[start:start + 256]
            hashed += shift
            np.minimum(least, hashed.min(axis=1), out=least)
        return least

    return minima


def signatures(docs: DataFrame) -> DataFrame:
    """Per document (id, text): shingle count, set digest, band keys and a byte per minimum."""
    @F.pandas_udf("n long, digest binary, bands array<bigint>, sketch binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles, minima = shingler(), hasher()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text)
                least = minima(found)
                bands = [xxhash.xxh64_intdigest(least[i:i + ROWS].tobytes(), seed=i) - 2 ** 63
                         for i in range(0, len(least), ROWS)] if len(found) else []
                rows.append((len(found), xxhash.xxh128_digest(found.tobytes()), bands,
                             (least >> np.uint32(4)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["n", "digest", "bands", "sketch"])

    return docs.select("id", sign("text").alias("s")).select("id", "s.*")


@contextmanager
def small_batches(spark: SparkSession, rows: int = TEXT_BATCH):
    """Send fewer rows at a time to Python, for rows that carry whole texts."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (u, v) whose signatures allow the similarity asked for."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        left = np.frombuffer(b"".join(a), dtype=np.uint8).reshape(len(a), -1)
        right = np.frombuffer(b"".join(b), dtype=np.uint8).reshape(len(b), -1)
        return pd.Series((left == right).mean(axis=1) >= LEAST_ESTIMATE)

    sized = 100 * F.least("n_u", "n_v") >= SIMILARITY_PERCENT * F.greatest("n_u", "n_v")
    return (pairs.join(sketches.toDF("u", "n_u", "sketch_u"), "u").join(sketches.toDF("v", "n_v", "sketch_v"), "v")
            .filter(sized).filter(close("sketch_u", "sketch_v")).select("u", "v"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (u, v) whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingles = shingler()
        for left, right in batches:
            verdicts, known = [], (None, None)
            for a, b in zip(left, right):
                if known[0] != b:
                    known = (b, shingles(b))
                x, y = shingles(a), known[1]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                verdicts.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
            yield pd.Series(verdicts, dtype=bool)

    with small_batches(pairs.sparkSession):
        return staged(pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
                      .filter(similar("text_u", "text_v")).select("u", "v"), "links")


def _joining_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (u, v) on full shingle sets that join different components within a part.

    ``members`` (part, id, component). Links that would close a circle are left out, so a
    part returns fewer links than it has members.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingles = shingler()
        # Members of the largest component come last and need no comparison with each other.
        group = group.assign(weight=group.groupby("component")["id"].transform("size")).sort_values(["weight", "component"])
        sets = [shingles(text) for text in group.pop("text")]
        sizes = np.array([len(found) for found in sets])
        ids, label = (group[c].to_numpy()[sizes > 0] for c in ("id", "component"))
        sizes = sizes[sizes > 0]
        links = []
        if len(sizes) > 1:
            _, codes = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            marked = np.zeros(len(codes), dtype=np.int32)
            label = label.copy()
        for i in range(len(sizes) - 1):
            if (label[i + 1:] == label[i]).all():
                continue
            own, first = codes[starts[i]:starts[i] + sizes[i]], starts[i + 1]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes[first:]], starts[i + 1:] - first)
            marked[own] = 0
            similar = 100 * shared >= SIMILARITY_PERCENT * (sizes[i] + sizes[i + 1:] - shared)
            for j in np.flatnonzero(similar) + i + 1:
                if label[j] != label[i]:
                    links.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return staged(members.join(texts.toDF("id", "text"), "id").groupBy("part").applyInPandas(compare, "u long, v long"),
                  "links")


def _mixed_bucket_members(members: DataFrame, components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members (part, id, component) that may be similar to one of another component.

    ``members`` (bucket, id). Buckets above ``BLOCK`` members are split into blocks, and each
    pair of blocks is a task's work of its own, so no bucket is ever gathered whole.
    """
    placed = (members.join(components.toDF("id", "component"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = (placed.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter(F.col("low") != F.col("high")).select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = (placed.join(mixed, "bucket").withColumn("own", own).withColumn("other", other)
             .join(sketches.toDF("id", "n", "sketch"), "id")
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                     (F.col("own") <= F.col("other")).alias("first"), (F.col("own") >= F.col("other")).alias("second"),
                     "id", "component", "n", "sketch"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        component, n = group["component"].to_numpy(), group["n"].to_numpy()
        sketch = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(len(group), -1)
        second = np.flatnonzero(group["second"].to_numpy())
        likely = np.zeros(len(group), dtype=bool)
        for i in np.flatnonzero(group["first"].to_numpy()):
            others = second[(component[second] != component[i])
                            & (100 * np.minimum(n[second], n[i]) >= SIMILARITY_PERCENT * np.maximum(n[second], n[i]))]
            close = others[(sketch[others] == sketch[i]).mean(axis=1) >= LEAST_ESTIMATE]
            if len(close):
                likely[i] = likely[close] = True
        return group.loc[likely, ["part", "id", "component"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            part = rows["part"].to_numpy()
            edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for start, end in zip(edges[:-2], edges[1:-1]):
                yield compare(rows.iloc[start:end].reset_index(drop=True))
            waiting = rows.iloc[edges[-2]:] if len(part) else None
        if waiting is not None:
            yield compare(waiting.reset_index(drop=True))

    return (parts.repartition("part").sortWithinPartitions("part")
            .mapInPandas(run, "part long, id long, component long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``n_shingles`` and ``component_id``, its group's smallest key."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    with small_batches(docs.sparkSession):
        signed = staged(signatures(docs), "signatures")
    known = signed.filter(F.col("id").isNotNull() & (F.col("n") > 0))
    distinct = staged(known.groupBy("digest").agg(F.min(F.struct("id", "n", "bands", "sketch")).alias("d"))
                      .select("digest", "d.*"), "distinct-sets")
    sketches = distinct.select("id", "n", "sketch")
    members = distinct.select(F.explode("bands").alias("bucket"), "id")
    shared = members.groupBy("bucket").agg(F.min("id").alias("v"), F.max("id").alias("last")).filter("v != last")
    members = staged(members.join(shared.select("bucket", "v"), "bucket"), "bucket-members")
    stars = members.filter("id != v").select(F.col("id").alias("u"), "v").distinct()
    links = _confirmed(_likely(stars, sketches), docs)
    components = staged(connected_components(links), "components")
    more = _joining_links(_mixed_bucket_members(members.select("bucket", "id"), components, sketches), docs)
    if not more.isEmpty():
        components = staged(connected_components(links.unionAll(more)), "components")
    groups = (distinct.select("digest", F.col("id").alias("node")).join(components, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component")))
    return (signed.join(groups, "digest", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
