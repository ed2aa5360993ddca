"""Tokenised corpora in compact binary files.

A file holds a range of documents in ascending order of their ids, as a sequence of blocks. In a
block, token ids are replaced by their frequency rank, so common tokens need one byte. Ranks are
stored in as many whole bytes as they need, least significant first; the byte counts of four ranks
share one control byte, and control bytes lie apart from the data. A reader looks the counts up in a
table of 256 rows and gathers all ranks of a block at once.

A block is, in little-endian order: ``magic, documents, tokens, distinct ids, data bytes``; then the
documents' ids, a byte each that says whether that id is null, their token counts, the distinct
token ids by rank, the control bytes and the data.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import shared_folder, whole_text, written
from betaweave.llm.word_tables import WordTable, slices

MAGIC = b"TOKB"
# Characters of text that a block holds, about.
_BLOCK_CHARS = 4_000_000
_HEADER = struct.Struct("<4sQQQQ")
# Row b: how many data bytes each of the four ranks under control byte b takes.
SIZES = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def pack(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids by rank, control bytes and data bytes of an array of token ids."""
    counts = np.bincount(tokens)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    ranks = rank[tokens]
    sizes = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24) + np.uint8(1)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    four = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return by_rank.astype("<u4"), control, four[np.arange(4) < sizes[:, None]]


def unpack(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The token ids that ``pack`` was given."""
    sizes = SIZES[control].reshape(-1)[:count]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=0))):
        has = np.flatnonzero(sizes > k)
        ranks[has] |= data[starts[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return by_rank[ranks]


def write_block(out, doc_ids: list[int | None], tokens: np.ndarray, counts: np.ndarray) -> None:
    by_rank, control, data = pack(tokens)
    out.write(_HEADER.pack(MAGIC, len(doc_ids), len(tokens), len(by_rank), len(data)))
    out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    out.write(bytes(x is None for x in doc_ids))
    for part in (counts.astype("<u8"), by_rank, control, data):
        out.write(part.tobytes())


def read_blocks(file) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Each block's document ids, tokens and token counts."""
    while header := file.read(_HEADER.size):
        magic, docs, tokens, distinct, data = _HEADER.unpack(header)
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        part = lambda kind, n: np.frombuffer(file.read(np.dtype(kind).itemsize * n), kind)
        ids, null, counts = part("<i8", docs), part("?", docs), part("<u8", docs).astype(np.int64)
        by_rank, control, packed = part("<u4", distinct), part("u1", -(-tokens // 4)), part("u1", data)
        yield [None if x else i for i, x in zip(ids.tolist(), null)], unpack(by_rank, control, packed, tokens), counts


class ByteTokenizer:
    """A byte-level tokenizer of the tokenizers library, fed with distinct words.

    Byte-level splitting always cuts before a single space between two other characters, so texts are
    cut there. Words that are cut that way on both sides are encoded in long strings, and told apart
    again by the number of bytes each token stands for. Tokens that the file adds to its vocabulary are
    found in texts too, as the library does; they can't take in white space, where texts are cut.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")
    _TWO_SPACES = re.compile(r"\s\s")
    # Marks the first word of a text, which has no space before it; never part of a text.
    _FIRST = "\ud800"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder()
        if any(token.lstrip or token.rstrip or re.search(r"\s", token.content) for token in added.values()):
            raise ValueError("added tokens that take in white space are not supported")
        sizes = {i: len(token) for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {i: len(token.content.encode()) for i, token in added.items()}
        self._bytes = np.zeros(max(sizes) + 1, np.int64)
        self._bytes[list(sizes)] = list(sizes.values())
        self.encode = WordTable(self._cut, self._encode_words).encode

    def _cut(self, text: str) -> list[str]:
        plain = not (self._TWO_SPACES.search(text) or text[:1] == " " or text[-1:] == " ")
        words = text.split(" ") if plain else self._CUT.split(text)
        words[0] = self._FIRST + words[0]
        return words

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        alone = [i for i, w in enumerate(words) if w[0] == self._FIRST or w[-1].isspace()]
        words = [w[1:] if w[0] == self._FIRST else " " + w for w in words]
        cuts = sorted({*range(0, len(words), 2000), *alone, *(i + 1 for i in alone), len(words)})
        ends = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        joined = ["".join(words[a:b]) for a, b in zip(cuts, cuts[1:])]
        found = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
        last = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(ends), side="right")
        return ids, np.diff(last, prepend=0)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each worker process, with the words it has met."""
    return ByteTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids, ``end_id`` behind each document's, to token files.

    Files go to ``folder``, or to a new folder under the shared one. Returns a row for each file:
    ``path, part, n_docs, n_tokens``, where ``part`` gives their order. Files that this table doesn't
    name come from tasks that were repeated. Null texts count as empty; documents without id come
    first; rows that repeat an id lie side by side, in an order that their texts decide.
    """
    folder = folder or shared_folder(docs.sparkSession, "token-files")
    folder = folder if "://" in folder else re.sub("^file:/*", "/", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, out, total = TaskContext.get().partitionId(), None, None, [0, 0]
        for batch in batches:
            texts, ids, start = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), 0
            for texts in slices(texts, _BLOCK_CHARS):
                if out is None:
                    path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.tok"
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(os.path.dirname(name), recursive=True)
                    out = system.open_output_stream(name)
                tokens, counts = _tokenizer(tokenizer_path).encode(texts)
                tokens = np.insert(tokens, np.cumsum(counts), end_id)
                write_block(out, ids[start : start + len(texts)], tokens, counts + 1)
                start += len(texts)
                total = [total[0] + len(texts), total[1] + len(tokens)]
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "n_docs": total[:1], "n_tokens": total[1:]})

    rows = docs.select("doc_id", whole_text().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(write, "path string, part long, n_docs long, n_tokens long")
    return written(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the token files that ``write_token_files`` has listed.

    Returns ``doc_id, start, n_tokens, tokens``: the number of tokens in all documents before it, its
    own, and its ids as little-endian unsigned 32-bit integers. Each file is read by a task of its own,
    block by block.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_stream(name) as file:
                for ids, tokens, counts in read_blocks(file):
                    starts = start + np.cumsum(counts) - counts
                    ends = np.append(0, np.cumsum(counts)) * 4
                    raw = tokens.astype("<u4").tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, pa.int64()), "start": starts, "n_tokens": counts,
                        "tokens": pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})
                    start += len(tokens)

    before = F.expr("coalesce(sum(n_tokens) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)")
    place = F.expr("int(row_number() OVER (ORDER BY part) - 1)")
    placed = files.select("path", before.alias("start"), place.alias("place"))
    return (
        placed.repartitionById(max(1, files.count()), "place")
        .select("path", "start")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
    )
