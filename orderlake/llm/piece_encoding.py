"""SentencePiece encoding for merge-type vocabularies, and decoding.

A text is normalised by the library and cut where no vocabulary piece can cross. Each part
starts as single characters; an agenda holds every adjacent pair that forms a piece, the
best score first and the leftmost on ties, and merges until no pair is left. Characters
outside the vocabulary become byte pieces. Every distinct part of an Arrow batch is also
encoded by the sentencepiece library, and the result says whether both agree.

Defined results: a null text counts as empty, and an empty text encodes to the end id alone.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
_CACHE_LIMIT = 600_000
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_ROWS = 200
_SHORT = 48


class PieceEncoder:
    """Encoder over the pieces and scores of a serialised sentencepiece model."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.bytes = [library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(library.is_byte(i) for i in self.bytes):
            raise ValueError("the vocabulary needs byte pieces for unknown characters")
        self.ids = {
            library.id_to_piece(i): i for i in range(size)
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.joints = {joint for piece in self.ids for joint in zip(piece, piece[1:])}
        # A text may be split before each space mark if no piece holds one after another character.
        self.splits = not any(second == SPACE != first for first, second in self.joints)
        self.cache: dict[str, tuple[int, ...]] = {}
        self.split_parts: dict[str, tuple[int, ...]] = {}
        self.wrong: set[str] = set()

    def merge(self, part: str) -> tuple[int, ...]:
        """Piece ids of one part by the score-ordered agenda of adjacent pairs."""
        symbols = self._merge_short(part) if len(part) <= _SHORT else self._merge_long(part)
        find, ids = self.ids.get, []
        for symbol in symbols:
            found = find(symbol)
            if found is None:
                ids.extend(self.bytes[value] for value in symbol.encode("utf-8"))
            else:
                ids.append(found)
        return tuple(ids)

    def _merge_short(self, part: str) -> list[str]:
        """The agenda as a list in text order: ``min`` finds the best score, ``index`` its leftmost pair."""
        cost, none = self.costs.get, math.inf
        symbols = list(part)
        agenda = [cost(a + b, none) for a, b in zip(part, part[1:])]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(joined + symbols[i + 1], none)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + joined, none)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda as a heap, with links between the symbols that are left."""
        n = len(part)
        symbols: list[str | None] = list(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        cost = self.costs.get
        agenda = [(cost(part[i:i + 2]), i, i + 1, part[i:i + 2]) for i in range(n - 1) if part[i:i + 2] in self.costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue  # one side has been merged since
            symbols[left], symbols[right] = joined, None
            right = after[left] = after[right]
            if right < n:
                before[right] = left
            for first, second in ((left, right), (before[left], left)):
                if first >= 0 and second < n and (pair := symbols[first] + symbols[second]) in self.costs:
                    heapq.heappush(agenda, (cost(pair), first, second, pair))
        return [symbol for symbol in symbols if symbol is not None]

    def words(self, text: str) -> list[str]:
        """Cache keys of a text's parts: a word stands for itself after one space mark, any
        other part has a space mark put before it."""
        normal = self.library.normalize(text)
        if self.splits and normal[:1] == SPACE and normal[-1] != SPACE and SPACE * 2 not in normal:
            return normal[1:].split(SPACE)
        return [part[1:] if part[0] == SPACE and part.count(SPACE) == 1 and len(part) > 1 else SPACE + part
                for part in (_PART.findall(normal) if self.splits else [normal] if normal else [])]

    def learn(self, words: set[str]) -> None:
        """Encode new parts, each also by the library; remember those where the two differ.

        A part is first split where no piece holds the two neighbouring characters side by
        side, since no merge can cross there and the shorter parts recur more often.
        """
        cache, pieces, joints = self.cache, self.split_parts, self.joints
        new = list(words)
        for word in new:
            part = word[1:] if word[:1] == SPACE else SPACE + word
            if word.isalpha():
                cache[word] = self.merge(part)
                continue
            ids, start = (), 0
            cuts = [i for i, joint in enumerate(zip(part, part[1:]), 1) if joint not in joints]
            for end in [*cuts, len(part)]:
                short = part[start:end]
                found = pieces.get(short)
                if found is None:
                    found = pieces[short] = self.merge(short)
                ids += found
                start = end
            cache[word] = ids
        # The library puts a space mark before a text, so it is given a part without its own.
        texts = {word: word[2:].replace(SPACE, " ") if word[:1] == SPACE else word for word in new
                 if word and (word[:1] != SPACE or word[1:2] == SPACE != word[1:])}
        for word, ids in zip(texts, self.library.encode(list(texts.values()), num_threads=1)):
            if cache[word] != tuple(ids):
                self.wrong.add(word)

    def encode_batch(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of each text with the end id, and whether the library agrees on all its parts."""
        cache, wrong = self.cache, self.wrong
        if len(cache) + len(self.split_parts) > _CACHE_LIMIT:
            for known in (cache, self.split_parts, wrong):
                known.clear()
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split).difference(cache))
        end = (self.library.eos_id(),)
        ids = [list(chain(chain.from_iterable(map(cache.__getitem__, words)), end)) for words in split]
        return ids, [not wrong or wrong.isdisjoint(words) for words in split]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      model_path: str | None = None) -> DataFrame:
    """Per document: key, ``ids`` (with the end id), their ``decoded`` text and ``matches_library``.

    The model file is read where this is called and sent along with the tasks.
    """
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()
    names = [key, "ids", "decoded", "matches_library"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                ids, agrees = encoder.encode_batch([value or "" for value in rows.column(1).to_pylist()])
                decoded = encoder.library.decode(ids, num_threads=1)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32())),
                                                  pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())],
                                                 names=names)

    docs = docs.select(key, text)
    key_type = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(encode, f"`{key}` {key_type}, ids array<int>, decoded string, matches_library boolean")
