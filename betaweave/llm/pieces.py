"""SentencePiece byte-pair encoding and decoding in array operations.

Words are merged side by side. Their symbols lie in one flat array; each round finds the best pair of
every word by a segmented minimum over pair ranks, merges its leftmost occurrence in all words at
once and closes the gaps, until no word has a pair left. Where a merged piece can't take part in a
better pair than its own, all its occurrences in the word are merged in the same round.

The model file supplies vocabulary and text normalisation; ids equal those of the library.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from betaweave.llm.shared import small_batches
from betaweave.llm.word_tables import WordTable, spread

BLANK = "▁"
_NONE = np.iinfo(np.int32).max
# Words that a worker remembers: fewer than the default, as merging a word anew costs little.
_TABLE_BYTES = 40_000_000


def _utf8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of code points, one after the other, and the number for each."""
    sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    size, point = np.repeat(sizes, sizes), np.repeat(points, sizes)
    place = spread(np.zeros(len(points), np.int64), sizes)
    part = point >> (6 * (size - 1 - place))
    first = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
    return np.where(place == 0, part | first, 0x80 | (part & 0x3F)), sizes


class PieceModel:
    """A byte-pair model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        self.end_id = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        words = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if model.unk_id() in self.byte_ids or any(map(model.is_unused, range(size))) or any(BLANK in p.lstrip(BLANK) for p in words):
            raise ValueError("only byte-pair models with byte fallback, all pieces in use and blanks at the start of pieces are supported")
        # A character that is no piece of its own is a symbol behind the pieces.
        self._of_char = np.arange(0x110000) + size
        for piece, i in words.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        symbol = lambda part: self._of_char[ord(part)] if len(part) == 1 else words.get(part, -1)
        pairs = [
            (left, right, i)
            for piece, i in words.items()
            for left, right in ((symbol(piece[:k]), symbol(piece[k:])) for k in range(1, len(piece)))
            if left >= 0 and right >= 0
        ]
        left, right, made = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        scores = np.array([model.get_score(i) for i in range(size)])
        values, self._rank, same = np.unique(-scores, return_inverse=True, return_counts=True)
        best = np.full(size, _NONE)
        for side in (left, right):
            np.minimum.at(best, side[side < size], self._rank[made[side < size]])
        self._alone = (best > self._rank) & (same[self._rank] == 1)
        keys = left * (size + 0x110000) + right
        order = np.argsort(keys)
        self._keys, self._made = keys[order], made[order]
        shown = [b" \xe2\x81\x87 " if model.is_unknown(i) else b"" if model.is_control(i) else bytes([int(p[3:5], 16)])
                 if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self._shown = np.frombuffer(b"".join(shown), np.uint8)
        self._shown_sizes = np.array([len(x) for x in shown])
        self._shown_starts = np.cumsum(self._shown_sizes) - self._shown_sizes
        self._table = WordTable(self._cut, self.merge, _TABLE_BYTES)

    def _cut(self, text: str) -> list[str]:
        return re.findall(f"{BLANK}*[^{BLANK}]+|{BLANK}+", self.processor.normalize(text))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges to, and the rank of that piece."""
        keys = left * (self.size + 0x110000) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        found = self._keys[at] == keys
        made = np.where(found, self._made[at], 0)
        return made, np.where(found, self._rank[made], _NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number for each word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, word = self._of_char[points], np.repeat(np.arange(len(words)), [len(w) for w in words])
        made, rank = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = _NONE
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            if (ended := least == _NONE).any():
                stay = np.repeat(~ended, sizes)
                done.append((word[~stay], symbols[~stay]))
                symbols, word, made, rank = symbols[stay], word[stay], made[stay], rank[stay]
                least, sizes = least[~ended], sizes[~ended]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            run = np.append(True, at[1:] != at[:-1] + 1) | first
            within = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[np.where(self._alone[made[at]], within % 2 == 0, first)]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))
            symbols, word, made, rank = symbols[keep], word[keep], made[keep], rank[keep]
            again = np.unique(np.concatenate([new, new[new > 0] - 1]))
            after = np.minimum(again + 1, len(symbols) - 1)
            made[again], rank[again] = self._pairs(symbols[again], symbols[after])
            rank[again[(word[after] != word[again]) | (after == again)]] = _NONE
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell out characters outside the vocabulary in byte pieces."""
        spelt = symbols >= self.size
        values, sizes = _utf8(symbols[spelt] - self.size)
        count = np.ones(len(symbols), np.int64)
        count[spelt] = sizes
        ids = np.repeat(symbols, count)
        ids[np.repeat(spelt, count)] = self.byte_ids[values]
        return ids.astype(np.int32), np.bincount(word, weights=count, minlength=words).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with the end id behind each, one after the other, and the number for each."""
        ids, lengths = self._table.encode(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of ids; control ids say nothing."""
        at = spread(self._shown_starts[ids], self._shown_sizes[ids])
        return self._shown[at].tobytes().decode("utf-8", errors="replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """One model for each worker process, with the words it has met."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add the ids of each whole text, with an end id behind them, as an array column.

    Null counts as the empty text, whose only id is the end id. ``model_path`` must be readable on
    every executor. A column that already has the name ``ids`` is replaced. Without ``keep_text`` the
    ids take the place of the text.
    """
    kept = docs.drop(ids)
    places = [i for i, name in enumerate(kept.columns) if keep_text or name != text]
    fields, names = [kept.schema.fields[i] for i in places], [*(kept.columns[i] for i in places), ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            flat, lengths = _model(model_path).encode([x or "" for x in batch.column(text).to_pylist()])
            ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.ListArray.from_arrays(ends, flat)], names)

    return kept.mapInArrow(encode, T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that each array of ids stands for; null ids give the empty text."""
    kept = encoded.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, lists = _model(model_path), batch.column(ids).fill_null([])
            flat, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            texts = [model.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(decoded, T.StringType())]))
