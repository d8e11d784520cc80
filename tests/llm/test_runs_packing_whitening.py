"""Word runs, best-two-fit packing and whitening against plain versions and library results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import best_fit_packing as packing, periodic_runs, whitening
from orderlake.llm.packing import default_tokenizer_path
from orderlake.llm.queries import whitened_embeddings, whole_documents_packed, word_runs
from tests.llm.texts import ODD_TEXTS, documents, prose


def runs_by_period(words, min_length, min_copies):
    """Every maximal stretch for every period, kept if no smaller period holds in all of it."""
    found, n = set(), len(words)
    for p in range(1, n // min_copies + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p) if p % q == 0)
            if j > i and length >= max(min_length, min_copies * p) and not smaller:
                found.add((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(45))]
    if len(words) > 6 and rng.random() < 0.6:
        start, period = rng.randrange(len(words) // 2), rng.randint(1, 5)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
    return words


@pytest.mark.parametrize("limits", [(6, 4), (2, 3), (10, 5)])
def test_runs_equal_a_search_by_period(limits):
    rng = random.Random(5)
    for _ in range(1500):
        words = random_words(rng)
        assert periodic_runs.find_runs(np.array(words, dtype=np.int32), *limits) == runs_by_period(words, *limits)


def test_lyndon_lengths_follow_their_definition():
    rng = random.Random(6)
    for _ in range(500):
        words = [*random_words(rng), 0]
        n, letters = len(words), max(words) + 1
        smaller = [next((j for j in range(i + 1, n) if words[j:] < words[i:]), n) - i for i in range(n)]
        assert periodic_runs.lyndon_lengths(words, letters) == smaller


def test_word_runs_of_odd_texts(spark):
    repeated = "a b " * 5 + "end " + "x " * 9
    texts = [*ODD_TEXTS, repeated, repeated, "one two " * 20_000]
    rows = {row["doc_id"]: row for row in periodic_runs.repeated_words(documents(spark, texts)).collect()}
    assert rows[0]["runs"] == [] and rows[0]["collapsed"] == "" and len(rows) == len(texts)
    assert [tuple(run) for run in rows[len(texts) - 2]["runs"]] == [(0, 10, 2), (11, 9, 1)]
    assert rows[len(texts) - 2]["collapsed"] == "a b end x"
    assert rows[len(texts) - 1]["collapsed"] == "one two"
    digests = {row["doc_id"]: row for row in word_runs(documents(spark, texts)).collect()}
    best = digests[len(texts) - 2]
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (2, 11, 9, 1, 9000)
    assert digests[0]["n_runs"] == 0 and digests[0]["start"] is None and digests[0]["runs_sha256"] == digests[1]["runs_sha256"]


def bins_one_by_one(sizes, capacity):
    """Best-two-fit without counting equal bins together."""
    left, bins = Counter(sizes), []
    while +left:
        (_, taken), *_ = packing.plan_bins(dict(+left), capacity)
        left -= Counter(taken)
        bins.append(taken)
    return bins


def test_plan_equals_packing_bin_by_bin():
    rng = random.Random(7)
    for _ in range(60):
        sizes = [rng.randint(1, rng.choice([10, 50, 100])) for _ in range(rng.randrange(120))]
        plan = packing.plan_bins(Counter(sizes), 100)
        used = Counter()
        for bins, taken in plan:
            assert sum(size * n for size, n in taken.items()) <= 100
            used.update({size: bins * n for size, n in taken.items()})
        assert used == Counter(sizes)
        assert sum(bins for bins, _ in plan) == len(bins_one_by_one(sizes, 100))


def test_two_smaller_items_replace_one_that_leaves_a_gap():
    assert packing.plan_bins({60: 1, 30: 1, 25: 1, 15: 1}, 100) == [(1, {60: 1, 25: 1, 15: 1}), (1, {30: 1})]


def test_pack_places_every_item_once(spark):
    rng = random.Random(8)
    sizes = [7] * 400 + [rng.randint(1, 64) for _ in range(300)] + [None, 0, 65]
    items = spark.createDataFrame([(size, i, "x") for i, size in enumerate(sizes)], "length int, offset long, size string")
    placed = packing.pack(items.repartition(5), capacity=64).collect()
    bins = defaultdict(list)
    for row in placed:
        bins[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sorted(str(size) for _, size in bins.pop(None)) == ["0", "65", "None"]
    assert sum(map(len, bins.values())) == 700
    for spans in bins.values():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end
            end += size
        assert end <= 64
    assert packing.pack(items.filter("false")).count() == 0


def test_documents_stay_whole_and_equal_the_library(spark, tmp_path):
    texts = [*ODD_TEXTS, *[prose(n, n) for n in (40, 3000, 12_000)]]
    pieces = defaultdict(list)
    for row in packing.token_pieces(documents(spark, texts)).collect():
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"], row["tokens"]))
    library = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text in enumerate(texts):
        found = sorted(pieces[doc_id])
        ids = np.frombuffer(b"".join(tokens for *_, tokens in found), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(length == 4096 for _, _, length, _ in found[:-1]) and [p for p, *_ in found] == list(range(len(found)))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert whole_documents_packed(spark, str(tmp_path)).count() == sum(map(len, pieces.values()))


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(whitening.WIDE)
    for _ in range(3):
        turn = turn @ (3 * np.eye(len(values)) - turn.T @ turn) / 2
    matrix = turn * np.array(values, dtype=whitening.WIDE) @ turn.T
    return (matrix + matrix.T) / 2, turn


@pytest.mark.parametrize("values", [
    np.linspace(900, 1, 24), [5.0], [0.0] * 4, [7.0] * 6 + [3.0, 1.0], [100 - k * 1e-10 for k in range(8)] + [4.0, 2.0, 1.0],
    [1 + k * 1e-9 for k in range(12)], [1e9, 1e3, 1.0, 1e-3]])
def test_eigenvectors_to_double_precision(values):
    matrix, _ = symmetric(values)
    found, vectors = whitening.refined_eigenvectors(matrix)
    scale = max(np.abs(values).max(), 1e-300)
    assert np.abs(np.sort(np.array(values))[::-1] - found).max() <= 1e-15 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-16 * scale


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.05, 0.4, 12)).astype(np.float32).tolist()
    odd = [None, [], [0.1] * 11 + [None], [0.1] * 11 + [float("nan")], [float("inf")] * 12, [0.5] * 3]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, vectors[0], *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened int").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = defaultdict(dict)
    for row in whitened_embeddings(spark, str(tmp_path)).collect():
        found[row["vec_id"]][row["component"]] = row
    x = np.floor(np.array([*vectors, vectors[0]], dtype=float) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ turn[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert sorted(found) == list(range(n))
    got = np.array([[found[i][c]["whitened"] for c in range(1, 9)] for i in range(n)])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-10
    assert [found[i][1]["deviation"] for i in range(n)] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert all(row["n"] == n and row["identity_error"] < 1e-12 for row in found[0].values())
    assert [found[0][c]["explained"] for c in range(1, 9)] == pytest.approx((values[::-1] / values.sum())[:8])


@pytest.mark.parametrize("vectors", [[], [None, [None]], [[0.5, 0.25]], [[0.5, 0.25]] * 3])
def test_whitening_without_variance(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * sum(v is not None and None not in v for v in vectors)
    assert all(row["whitened"] is None and row["explained"] == 0 and row["deviation"] == 0 for row in rows)


def test_fractional_vectors_of_mixed_scale_become_white(spark):
    columns = F.array(*[F.randn(seed=i) * 10.0 ** (i - 3) + 5 for i in range(6)])
    vectors = spark.range(0, 2000, 1, 3).select(columns.alias("vector"))
    vectors = spark.createDataFrame(vectors.toPandas())
    model = whitening.fit_whitening(vectors, components=6)
    assert whitening.identity_error(vectors.select(whitening.whitened("vector", model)), model) < 1e-6
