"""Byte-level byte-pair encoding of texts, and decoding.

A text is cut into pieces by the tokenizer's split pattern. Each distinct piece is encoded once a Python
worker: its bytes form a doubly linked list of symbols, a priority queue gives the pair with the lowest merge rank, and
entries whose symbols have changed since are skipped. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.words import text_chunks

#: How byte-level vocabularies of this family split a text, before any merge.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece never goes on from another character to white space, so a long text may be cut there.
CUT = regex.compile(r"(?<=\S)\s")
#: Code points, or token ids, handled at once, so that one long text needs little more memory than its ids.
BLOCK = 1 << 20
#: Pieces that a worker remembers, and the length up to which it does.
KNOWN_PIECES, KNOWN_LENGTH = 1_000_000, 64


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids``, little-endian 32-bit integers in a row.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. Its special tokens are recognised in the
    text and none are added. A null text counts as empty and has no tokens. Repeated rows and rows without an id each
    give their own row.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, tokenizer_file), "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for; bytes that aren't UTF-8 become U+FFFD."""
    kept = [f.simpleString().split(":", 1) for f in encoded.schema if f.name != "text"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*kept, ["text", "string"]])
    return encoded.select(*[F.col(f"`{name}`") for name, _ in kept]).mapInArrow(
        lambda batches: _decoded(batches, tokenizer_file), schema)


class Vocabulary(dict):
    """Token ids, as bytes, of every piece seen so far."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            stored = json.load(f)
        numbers = stored["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        #: For two neighbouring symbols: the rank of their merge and the symbol it gives.
        self.merges = {(numbers[a], numbers[b]): (rank, numbers[a + b]) for rank, (a, b) in enumerate(pairs)}
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        self.symbols = [numbers[letter] for letter in byte_of]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        strings = {number: bytes(byte_of[c] for c in text) for text, number in numbers.items() if text not in self.special}
        strings |= {number: text.encode() for text, number in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.merged([self.symbols[b] for b in piece.encode()])).tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no merge applies."""
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                pair = symbols[left], symbols[after[left]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], left, *pair))

        for i in range(size - 1):
            offer(i)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right >= size or symbols[right] != b:
                continue  # stale: one of the two has been merged since
            symbols[left], symbols[right] = self.merges[a, b][1], -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        parts = self.split.split(text) if self.split else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:  # the split keeps the special tokens at odd places
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + BLOCK) if len(part) - start > BLOCK else None
                end = cut.start() if cut else len(part)
                out.append(b"".join(map(self.__getitem__, PIECES.findall(part[start:end]))))
                start = end
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4")
        parts = (b"".join(map(self.strings.__getitem__, numbers[i:i + BLOCK].tolist())) for i in range(0, len(numbers), BLOCK))
        return b"".join(parts).decode("utf-8", "replace")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in such vocabularies: itself where it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_file: str) -> Vocabulary:
    """Kept by a Python worker for its next task."""
    return Vocabulary(tokenizer_file)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    known = _vocabulary(tokenizer_file)
    for batch in batches:
        for chunk in text_chunks(batch):
            ids = [known.encode(t.as_py() or "") for t in chunk.column("text")]
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    known = _vocabulary(tokenizer_file)
    for batch in batches:
        for chunk in text_chunks(batch, "ids"):
            texts = [None if x.as_py() is None else known.decode(x.as_py()) for x in chunk.column("ids")]
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(texts, pa.string())], [*chunk.schema.names, "text"])
