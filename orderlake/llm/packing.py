"""Packing token sequences into fixed-length training sequences.

Placing examples is vector bin packing: a sequence has limits on its tokens, its segments
and its loss-bearing tokens, and of the examples that still fit the one with the greatest
dot product of need and free capacity goes in. Where nothing fits, an example is cut to
fill the space. Each task packs its own rows through a window of waiting examples, so
memory is bounded and nothing is shuffled. What is left at a task's end is split into
sequences whose lengths are powers of two, which need no padding.

Defined results: a null or empty text is the end id alone; repeated rows are packed as
separate examples; a null key stays null.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

_MARKS = b".,!?:;%&*#$"
_CACHE_LIMIT = 500_000
_ROWS = 200


class WordTokenizer:
    """Encodes texts part by part between white space, each distinct part once.

    Only for tokenizers that lower-case, drop white space and never join characters across
    it or across the end of a run of letters.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.cache: dict[bytes, bytes] = {}
        # How the model writes the letters of western European languages beyond ASCII.
        accented = [chr(code) for code in range(0xC0, 0x100) if chr(code).isalpha()]
        self.symbols = {ord(letter): self.library.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in accented}

    def _word(self, part: bytes) -> bytes | None:
        """Ids of a part that is a single word for the model; None if it may be more or other than that."""
        if part.isalpha():  # ASCII letters alone
            word = part.decode().lower()
        else:
            word = part.decode().lower()
            if not word.isalpha() or any(letter > "z" and ord(letter) not in self.symbols for letter in word):
                return None
            word = word.translate(self.symbols)
        return _packed([token.id for token in self.library.model.tokenize(word)])

    def _learn(self, parts: set[bytes]) -> None:
        cache = self.cache
        split, other = [], set()
        for part in parts:
            word = part.rstrip(_MARKS)
            ids = (cache.get(word) or self._word(word)) if word else None
            if ids is None:
                other.add(part)
            elif word == part:
                cache[part] = ids
            else:
                cache[word] = ids
                tail = part[len(word):]
                split.append((part, ids, tail))
                if tail not in cache:
                    other.add(tail)
        other = list(other)
        texts = [part.decode() for part in other]
        for part, encoded in zip(other, self.library.encode_batch_fast(texts, add_special_tokens=False)):
            cache[part] = _packed(encoded.ids)
        for part, ids, tail in split:
            cache[part] = ids + cache[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > _CACHE_LIMIT:
            self.cache.clear()
        # Bytes are split and lower-cased at ASCII characters only. Texts that may hold the
        # name of a special token keep their case, which matters there.
        raw = [text.encode() for text in texts]
        split = [(text if b"<|" in text else text.lower()).split() for text in raw]
        self._learn(set().union(*split).difference(self.cache))
        return [b"".join(map(self.cache.__getitem__, parts)) for parts in split]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of an example; those from ``loss_from`` on bear loss."""

    key: object
    tokens: np.ndarray
    loss_from: int
    start: int
    end: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Length of the longest beginning within both limits."""
        return min(self.end - self.start, tokens, max(0, self.loss_from - self.start) + loss_tokens)

    def cut(self, length: int) -> Piece:
        """Take the first ``length`` tokens off as a piece of their own."""
        head = Piece(self.key, self.tokens, self.loss_from, self.start, self.start + length)
        self.start += length
        return head


class Packer:
    """Packs pieces into sequences, at most ``window`` pieces waiting at a time."""

    def __init__(self, limits: Limits, window: int, min_piece: int, first_id: int):
        self.limits, self.window, self.min_piece, self.next_id = limits, window, min_piece, first_id
        self.waiting: list[Piece] = []
        self.rows: list[tuple] = []

    def add(self, key: object, tokens: np.ndarray, loss_from: int) -> None:
        piece = Piece(key, tokens, loss_from, 0, len(tokens))
        while True:
            length = piece.longest(self.limits.tokens, self.limits.loss_tokens)
            if length == self.limits.tokens:
                self._emit([piece.cut(length)])
            elif length < piece.end - piece.start:
                self.waiting.append(piece.cut(length))
            else:
                break
        if piece.end > piece.start:
            self.waiting.append(piece)
        if len(self.waiting) >= self.window:
            self._pack(self.window // 2)

    def finish(self) -> None:
        self._pack(0)

    def _pack(self, leave: int) -> None:
        pieces = self.waiting
        sizes = np.array([p.end - p.start for p in pieces], dtype=np.int64)
        losses = np.array([p.loss() for p in pieces], dtype=np.int64)
        left = len(pieces)
        limits = self.limits
        while left > leave:
            chosen: list[Piece] = []
            tokens, loss = limits.tokens, limits.loss_tokens
            while tokens and len(chosen) < limits.segments and left:
                free = np.array([tokens / limits.tokens ** 2, loss / limits.loss_tokens ** 2])
                fits = (sizes > 0) & (sizes <= tokens) & (losses <= loss)
                # The segment term is the same for every piece, so it can't change the choice.
                match = np.where(fits, free[0] * sizes + free[1] * losses, -1.0)
                best = int(match.argmax())
                if match[best] >= 0:
                    piece = pieces[best]
                    sizes[best] = 0
                    left -= 1
                else:
                    best = int(sizes.argmax())
                    length = pieces[best].longest(tokens, loss)
                    if length < min(self.min_piece, sizes[best]):
                        break
                    piece = pieces[best].cut(length)
                    sizes[best] -= length
                    losses[best] = pieces[best].loss()
                chosen.append(piece)
                tokens -= piece.end - piece.start
                loss -= piece.loss()
            if tokens >= self.min_piece:
                self._emit_short(chosen)
            else:
                self._emit(chosen)
        self.waiting = [p for p, size in zip(pieces, sizes) if size > 0]

    def _emit_short(self, pieces: list[Piece]) -> None:
        """Split what doesn't fill a sequence into lengths that are powers of two."""
        total = sum(p.end - p.start for p in pieces)
        rest = list(reversed(pieces))
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            part = []
            while room:
                piece = rest.pop()
                if piece.end - piece.start > room:
                    part.append(piece.cut(room))
                    rest.append(piece)
                    room = 0
                else:
                    part.append(piece)
                    room -= piece.end - piece.start
            self._emit(part)

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            length = p.end - p.start
            self.rows.append((p.key, p.start, length, p.tokens[p.start:p.end].tobytes(), len(p.tokens),
                              self.next_id, offset))
            offset += length
        self.next_id += 1


def _place(df: DataFrame, read: Callable[[], Callable[[pa.RecordBatch], Iterator[tuple]]], limits: Limits,
           window: int, min_piece: int) -> DataFrame:
    """Pack what ``read`` makes of each batch: (key, tokens, first token that bears loss)."""
    names = ["key", "start", "length", "tokens", "key_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, window, min_piece, TaskContext.get().partitionId() << 36)
        examples, types = read(), []

        def placed() -> Iterator[pa.RecordBatch]:
            if packer.rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packer.rows), types)], names=names)
                packer.rows = []

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for start in range(0, batch.num_rows, _ROWS):
                for key, tokens, loss_from in examples(batch.slice(start, _ROWS)):
                    packer.add(key, np.frombuffer(tokens, dtype="<u4"), loss_from)
                yield from placed()
        packer.finish()
        yield from placed()

    return df.mapInArrow(run, f"key {df.schema[0].dataType.simpleString()}, start long, length long, tokens binary, "
                              "key_tokens long, sequence_id long, offset long")


def pack(examples: DataFrame, limits: Limits = Limits(), window: int = 1024, min_piece: int = 16) -> DataFrame:
    """Pack ``examples`` (key, tokens, loss_from) into sequences; one row per placed piece.

    ``tokens`` holds little-endian unsigned 32-bit ids and ``loss_from`` the first token
    that bears loss (null or 0: all do). Sequence ids combine the task's number with a
    counter, so they are unique without a global order. Spaces below ``min_piece`` tokens
    are padded rather than filled with a scrap of an example.
    """
    def read():
        return lambda rows: ((key, tokens or b"", loss_from or 0)
                             for key, tokens, loss_from in zip(*(column.to_pylist() for column in rows.columns)))

    return _place(examples.select("key", "tokens", "loss_from"), read, limits, window, min_piece)


def pack_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_path: str | None = None,
               end_id: int = 1, limits: Limits = Limits(), window: int = 1024, min_piece: int = 16) -> DataFrame:
    """Tokenise texts, each with an end id, and pack them as ``pack`` does; all tokens bear loss.

    The tokenizer file is read where this is called and sent along with the tasks.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()

    def read():
        tokenizer, end = WordTokenizer(definition), _packed([end_id])

        def examples(rows: pa.RecordBatch) -> Iterator[tuple]:
            texts = [value or "" for value in rows.column(1).to_pylist()]
            return ((k, tokens + end, 0) for k, tokens in zip(rows.column(0).to_pylist(), tokenizer.encode(texts)))

        return examples

    return _place(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), read, limits, window, min_piece)
