"""Toxicity of documents whose wording may be disguised.

A noisy-channel decoder undoes leetspeak ("l0s3r"), spacing ("l o s e r") and repetition
("looooser"): every symbol of a suspicious token opens a few readings, and Viterbi search
under a character trigram model of the corpus picks the likeliest word. Restored words are
then scored by word-piece evidence learned from labelled documents.

Defined results: null and empty texts score as texts without any evidence; repeated rows
score alike; without labelled toxic documents no evidence exists and all scores are low.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from orderlake.llm.corpus import fold, staged

# Codes of the character model: a letter's code point, BOUNDARY between words, and OTHER for the
# characters of syllabic and ideographic scripts, which are neither stretched nor spelled out.
BOUNDARY, OTHER, FIRST_IDEOGRAPH = 0, 1, 0x2E80
_BITS = 14
#: Trigrams rarer than this share are left to the pairs they hold, so a model has at most its inverse of them.
LEAST_SHARE = 1e-7

# Letters that a digit or sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "€": "e"}
_SEPARATORS = frozenset(" .-_*~,/'")

# Costs, in nats, of the channel's edits.
SUBSTITUTION, DROPPED_SEPARATOR, DROPPED_REPEAT, DROPPED_OTHER = 0.5, 0.2, 0.7, 6.0

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(
    r"[^\W\d_][0134578@$!|+€9]+[^\W\d_]|^[0134578@$!|+€9]{1,2}[^\W\d_]{2}|[^\W\d_]{2}[$@0134578€9]{1,2}\W*$"
    r"|([^\W\d_])\1\1|(?:^|[\W_])[^\W\d_](?:[.\-_*~][^\W_]){2}")
_CACHE_LIMIT = 200_000
LetterScorer = Callable[[int, int, int], float]


def _code(letter: str) -> int:
    return BOUNDARY if not letter.isalpha() else ord(letter) if ord(letter) < FIRST_IDEOGRAPH else OTHER


def _letter_codes(text: str, table: np.ndarray) -> np.ndarray:
    """Codes of a text's characters, ``table`` holding those of all below the ideographs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points < FIRST_IDEOGRAPH, table[np.minimum(points, FIRST_IDEOGRAPH - 1)], OTHER)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != BOUNDARY) | (codes[:-1] != BOUNDARY)
    return codes[keep]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights=counts, minlength=len(found))


@dataclass(frozen=True)
class CharacterModel:
    """How likely each letter follows two others, by counts of letter triples in the corpus.

    Triples that are rare or unknown are judged by their last pair, and pairs by their last
    letter.
    """

    triples: tuple[np.ndarray, np.ndarray]

    def scorer(self) -> Callable[[int, int, int], float]:
        """A function from three codes to the log probability of the last after the first two."""
        keys, counts = self.triples
        pair, one = (1 << 2 * _BITS) - 1, (1 << _BITS) - 1
        tables = [(keys, counts), _summed(keys & pair, counts), _summed(keys & one, counts),
                  _summed(keys >> _BITS, counts), _summed((keys >> _BITS) & one, counts)]
        total, letters = counts.sum(), len(tables[2][0]) + 1
        known: dict[int, float] = {}

        def count(table: int, key: int) -> float:
            found, sums = tables[table]
            at = int(found.searchsorted(key))
            return float(sums[at]) if at < len(found) and found[at] == key else 0.0

        def log_probability(a: int, b: int, c: int) -> float:
            key = (a << 2 * _BITS) | (b << _BITS) | c
            value = known.get(key)
            if value is None:
                single = (count(2, c) + 1.0) / (total + letters)
                double = (count(1, key & pair) + 20.0 * single) / (count(4, b) + 20.0)
                value = known[key] = math.log((count(0, key) + 20.0 * double) / (count(3, key >> _BITS) + 20.0))
            return value

        return log_probability


def character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Count the letter triples of every text, over the whole alphabet.

    Tasks count their own texts and Spark adds the counts up. What reaches the driver grows
    with the languages of the corpus, up to ``1 / LEAST_SHARE`` triples.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.array([_code(chr(point)) for point in range(FIRST_IDEOGRAPH)], dtype=np.int64)
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0)

        def added(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            codes = _letter_codes("  ".join(["", *texts, ""]), table)
            found, times = np.unique((codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:], return_counts=True)
            return _summed(np.concatenate([keys, found]), np.concatenate([counts, times]))

        pending, length = [], 0
        for batch in batches:
            for value in batch["text"]:
                pending.append(value or "")
                length += len(pending[-1])
                if length > 1_000_000:
                    keys, counts = added(pending)
                    pending, length = [], 0
        keys, counts = added(pending)
        yield pd.DataFrame({"triple": keys, "n": counts.astype(np.int64)})

    triples = staged(docs.select(F.col(text).alias("text")).mapInPandas(count, "triple long, n long")
                     .groupBy("triple").agg(F.sum("n").alias("n")), "character-triples")
    total = triples.agg(F.sum("n")).first()[0] or 0
    rows = triples.filter(F.col("n") >= LEAST_SHARE * total).orderBy("triple").toPandas()
    return CharacterModel((rows["triple"].to_numpy(dtype=np.int64), rows["n"].to_numpy(dtype=float)))


def restore(token: str, logp: LetterScorer) -> str:
    """The likeliest plain reading of a disguised token, words separated by spaces."""
    beam = {(0, 0): (0.0, None)}  # last two codes -> (log probability, linked letters)
    for symbol in token.lower():
        if symbol in _SEPARATORS:
            options = [(" ", 0.0)]
            dropped = DROPPED_SEPARATOR
        else:
            options = [(letter, SUBSTITUTION) for letter in READINGS.get(symbol, "")]
            if symbol.isalpha():
                options.append((symbol, 0.0))
            dropped = DROPPED_OTHER
        letters = {letter for letter, _ in options}
        options = [(letter, _code(letter), cost) for letter, cost in options]
        after: dict = {}
        for (a, b), (score, path) in beam.items():
            for letter, code, cost in options:
                if code == b == BOUNDARY:
                    state, value, trail = (a, b), score, path
                else:
                    state = (b, code)
                    value = score + logp(a, b, code) - cost
                    trail = (letter, path)
                if state not in after or value > after[state][0]:
                    after[state] = (value, trail)
            same = path is not None and path[0] in letters
            value = score - (DROPPED_REPEAT if same else dropped)
            if (a, b) not in after or value > after[(a, b)][0]:
                after[(a, b)] = (value, path)
        beam = after
    _, path = max(((score + logp(a, b, 0), path) for (a, b), (score, path) in beam.items()),
                  key=lambda end: end[0])
    letters = []
    while path is not None:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters)).strip()


def word_pieces(word: str) -> set[str]:
    """Beginnings and endings of a word, with its ends marked, so that inflected and
    compounded forms share evidence."""
    marked = f"^{word}$"
    return ({marked[:n] for n in range(4, min(len(marked), 10) + 1)}
            | {marked[-n:] for n in range(5, min(len(marked), 10) + 1)}) or {marked}


def _token_words(token: str, model: LetterScorer) -> list[str]:
    words = _WORD.findall(token)
    if _DISGUISED.search(token):
        words += restore(token, model).split()
    return words


def _spelled_out(tokens: list[str]) -> Iterator[str]:
    """Runs of at least three single characters, as "l o s e r" leaves them."""
    run: list[str] = []
    for token in [*tokens, "  "]:
        if len(token) == 1:
            run.append(token)
            continue
        if len(run) >= 3 and len(set(run)) > 1:
            yield " ".join(run)
        run = []


def text_words(text: str | None, model: LetterScorer) -> Counter:
    """Words of a text with their counts, restored readings included."""
    tokens = (text or "").lower().split()
    words: Counter = Counter()
    for token, n in Counter(tokens).items():
        for word in _token_words(token, model):
            words[word] += n
    for spelled in _spelled_out(tokens):
        words.update(restore(spelled, model).split())
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, evidence per word piece, and the weights of the final score."""

    characters: CharacterModel
    evidence: dict[str, float]
    weights: tuple[float, ...]

    def reader(self) -> Callable[[str | None], list[float]]:
        """A function from a text to its features: strongest evidence, total and density."""
        cache: dict[str, float] = {}
        known, characters = self.evidence, self.characters.scorer()

        # Most words share neither their first nor their last characters with any known piece.
        heads, tails = {piece[:4] for piece in known}, {piece[-5:] for piece in known}

        def strongest(words: list[str]) -> float:
            return max((known.get(piece, 0.0) for word in words if f"^{word}$"[:4] in heads or f"^{word}$"[-5:] in tails
                        for piece in word_pieces(word)), default=0.0)

        def features(text: str | None) -> list[float]:
            tokens = (text or "").lower().split()
            if len(cache) > _CACHE_LIMIT:
                cache.clear()
            for token in set(tokens).difference(cache):
                cache[token] = strongest(_token_words(token, characters))
            found = list(filter(None, map(cache.__getitem__, tokens)))
            if list(map(len, tokens)).count(1) >= 3:
                for spelled in _spelled_out(tokens):
                    value = strongest(restore(spelled, characters).split())
                    if value:
                        found.append(value)
            total = sum(found)
            return [max(found, default=0.0), math.log1p(total), math.log1p(100.0 * total / (len(tokens) + 20.0))]

        return features

    def scores(self, features: np.ndarray) -> np.ndarray:
        odds = self.weights[0] + features @ np.array(self.weights[1:])
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -30.0, 30.0)))


def _piece_evidence(sample: DataFrame, characters: CharacterModel, min_toxic: int, min_evidence: float,
                    prior: float = 10.0) -> dict[str, float]:
    """Per word piece, how far it moves the log odds that a word stands in a toxic text.

    ``prior`` pseudo-occurrences at the overall toxic share temper rare pieces.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {}
        scorer = characters.scorer()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                pieces: Counter = Counter()
                for word, n in text_words(text, scorer).items():
                    for piece in word_pieces(word):
                        pieces[piece] += n
                    pieces[""] += n
                for piece, n in pieces.items():
                    entry = seen.setdefault(piece, [0, 0, 0])
                    entry[label] += n
                    entry[2] += label
        yield pd.DataFrame([(piece, *entry) for piece, entry in seen.items()],
                           columns=["piece", "clean", "toxic", "texts"])

    counts = staged(
        sample.dropDuplicates(["text", "label"]).select("text", "label")
        .mapInPandas(count, "piece string, clean long, toxic long, texts long")
        .groupBy("piece").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                              F.sum("texts").alias("texts")).filter(F.col("texts") >= min_toxic),
        "toxicity-pieces")
    total = counts.filter(F.col("piece") == "").first()
    if total is None or total["clean"] == 0:
        return {}
    base = total["toxic"] / (total["toxic"] + total["clean"])
    share = (F.col("toxic") + prior * base) / (F.col("toxic") + F.col("clean") + prior)
    rows = (counts.filter(F.col("piece") != "")
            .withColumn("evidence", F.log(share / (1 - share)) - math.log(base / (1 - base)))
            .filter(F.col("evidence") >= min_evidence).collect())
    return {row["piece"]: row["evidence"] for row in rows}


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -30.0, 30.0)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty,
                               x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(w) for w in weights)


def fit_toxicity(docs: DataFrame, examples: DataFrame, max_examples: int = 12_000, min_toxic: int = 4,
                 min_evidence: float = 2.0) -> ToxicityModel:
    """Learn the character model from all of ``docs`` and the evidence from ``examples``.

    ``examples`` has doc_id, text and label (0 or 1). About ``max_examples`` of them are used,
    picked by a hash of doc_id, which also bounds the evidence; three quarters give the
    evidence per word piece, and the last quarter the weights that turn it into a probability.
    """
    characters = character_model(docs)
    labelled = examples.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    share = max_examples / max(labelled.select("doc_id").count(), 1)
    picked = labelled if share >= 1 else labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < int(share * (1 << 31)))
    sample = staged(picked.repartition(F.col("doc_id")), "toxicity-sample")
    part = fold(F.concat(F.lit("part "), F.col("doc_id").cast("string")), 4)
    evidence = _piece_evidence(sample.filter(part != 0), characters, min_toxic, min_evidence)
    draft = ToxicityModel(characters, evidence, (0.0, 0.0, 0.0, 0.0))
    tuning = (sample.filter(part == 0).select("label", text_features("text", draft).alias("features"))
              .toPandas())
    if tuning["label"].nunique() < 2:
        weights = (-4.0, 1.0, 0.0, 0.0)
    else:
        weights = _logistic(np.vstack(tuning["features"]), tuning["label"].to_numpy(dtype=float))
    return ToxicityModel(characters, evidence, weights)


def text_features(text: Column | str, model: ToxicityModel) -> Column:
    """The features that a score is computed from."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = model.reader()
        for texts in batches:
            yield pd.Series([read(value) for value in texts], dtype=object)

    return features(text)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; higher means toxic is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = model.reader()
        for texts in batches:
            features = np.array([read(value) for value in texts], dtype=float).reshape(-1, 3)
            yield pd.Series(model.scores(features), dtype=float)

    return score(text)
