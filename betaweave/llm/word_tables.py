"""Token ids of texts by way of their distinct words.

Natural text repeats its words, and a tokenizer's result for a word doesn't depend on its neighbours
once texts are cut where the tokenizer always cuts. So a worker encodes each distinct word once and
puts the ids of a text together by array indexing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Bytes of distinct words that a worker remembers before it starts afresh; bounds its memory, not its results.
MOST_BYTES = 160_000_000
# What a word takes besides its characters: its entry, its number, the headers of both, and its ids.
_WORD_BYTES = 350
# Characters handled at once.
SLICE_CHARS = 1_000_000


class _Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several runs, one after the other: ``starts[i], starts[i] + 1, ...``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTable:
    """Encodes texts, given how to cut them into words and how to encode a list of new words.

    ``encode_words`` returns the ids of all words, one after the other, and the number for each word.
    """

    def __init__(
        self,
        cut: Callable[[str], list[str]],
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        most_bytes: int = MOST_BYTES,
    ):
        self._cut, self._encode_words, self._most_bytes = cut, encode_words, most_bytes
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._bytes = _Numbered(), 0
        self._ids, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._bytes > self._most_bytes:
            self._forget()
        known = len(self._numbers)
        words = [np.fromiter(map(self._numbers.__getitem__, self._cut(text)), np.int64) for text in texts]
        if len(self._numbers) > known:
            new = list(self._numbers)[known:]
            ids, lengths = self._encode_words(new)
            self._bytes += sum(map(len, new)) + _WORD_BYTES * len(new)
            self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        starts = np.cumsum(self._lengths) - self._lengths
        flat = np.concatenate(words)
        lengths = self._lengths[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(x) for x in words])]
        return self._ids[spread(starts[flat], lengths)], np.diff(ends, prepend=0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number for each text."""
        parts = [self._encode_slice(part) for part in slices(texts)]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into parts of about ``most`` characters; texts stay whole."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= most:
            yield part
            part, chars = [], 0
    if part:
        yield part
