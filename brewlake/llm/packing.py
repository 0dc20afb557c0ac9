"""Packing of tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.links import sorted_groups
from brewlake.llm.words import RangeHasher, text_bytes, text_chunks, white_space_table, word_ranges

#: Words whose token ids a Python worker keeps; it starts afresh beyond that.
KNOWN_WORDS = 2_000_000
#: A control character that is one token by itself; it stands between words that are tokenised together.
MARK = "\x01"
#: Pieces that are packed together. Packing leaves a few part-filled sequences a group.
GROUP_PIECES = 20_000
#: Tokens of a group whose pieces carry their ids, so that long pieces don't fill a task's memory.
GROUP_TOKENS = 10_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut it every ``max_tokens`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, and the ids themselves as
    ``ids`` if asked for. A null text counts as empty and is the end token alone.
    The tokenizer must split at white space and drop it, so that a text's ids are
    those of its words.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer_file, max_tokens, end_id, with_ids),
        PIECES + (", ids array<int>" if with_ids else ""),
    )


def pack(pieces: DataFrame, max_tokens: int, max_documents: int | None = None, max_attention: int | None = None,
         rule: str = "norm", weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """Place pieces in sequences; adds ``sequence_id`` and ``offset`` to the columns of ``pieces``.

    A sequence has three capacities: tokens, pieces, and attention cost, the sum of
    squared lengths. Pieces go longest first into an open sequence that has room in all
    three. ``rule`` picks it: ``norm`` takes the one with the smallest weighted norm of
    what would remain, ``dot`` the one whose remaining room has the largest weighted dot
    product with the piece. A piece beyond a capacity by itself gets its own sequence.

    Pieces are packed in groups of about ``GROUP_PIECES``, so no task grows with the corpus; those that carry
    ``ids`` in groups of at most about ``GROUP_TOKENS`` tokens. The ids never leave Spark for Python here. Pieces with
    ids are computed twice, to count them and to pack them, as a stored copy takes more room than the documents.
    """
    with_ids = "ids" in pieces.columns
    if not with_ids:
        pieces = pieces.checkpoint()
    number, tokens = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, round(number / GROUP_PIECES), -(-tokens // GROUP_TOKENS) if with_ids else 0)
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2], float)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups)).cast("int"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _places(columns, capacity, rule, np.array(weights))

    # With ids, pieces of one length have a fixed order, so a repeated task places them as before. A place depends on the
    # pieces ahead of it: called not deterministic, the function lets no filter move below it.
    ties = ["doc_id", "piece", "start", "ids_crc32"] if with_ids else []
    ordered = dealt.repartition(groups, "_group").sortWithinPartitions("_group", F.desc("length"), *ties)
    placed = ordered.withColumn("_place", place.asNondeterministic()("_group", "length"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def training_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``: ``sequence_id, ids, doc_id, piece, length``.

    The last three list the sequence's pieces in their order, so that a model can be kept from looking across documents.
    """
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id", "piece", "length"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), "parts.doc_id", "parts.piece", "parts.length")


class _WordIds:
    """Token ids of words seen so far, found by the words' hashes."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; Spark runs tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def numbers(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each distinct word, given by its hash, in ascending order, and its range in ``data``."""
        if len(self.hashes) > KNOWN_WORDS:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            size = ends[new] - starts[new]
            edges = np.append(0, np.cumsum(size))
            letters = data[np.repeat(starts[new] - edges[:-1], size) + np.arange(edges[-1])]
            words = pa.Array.from_buffers(pa.large_string(), len(new), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
            ids, sizes = self._coded(words.to_pylist(), bool((letters == ord(MARK)).any()))
            first = len(self.begin) - 1
            self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, ids)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.number = np.insert(self.number, at[new], np.arange(first, first + len(new)))
        return self.number[np.searchsorted(self.hashes, hashes)]

    def _coded(self, words: list[str], marked: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of each. Many words a call cost less than one."""
        code = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if marked or len(mark := code([MARK])[0]) != 1:
            ids = code(words)
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids])
        lines = [f" {MARK} ".join([*words[i:i + 100], ""]) for i in range(0, len(words), 100)]
        ids = np.fromiter(chain.from_iterable(code(lines)), np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> _WordIds:
    """Kept by a Python worker for its next task."""
    return _WordIds(tokenizer_file)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, max_tokens: int, end_id: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    known, separators = _word_ids(tokenizer_file), white_space_table()
    for batch in batches:
        for chunk in text_chunks(batch):
            data, offsets = text_bytes(chunk.column("text"))
            starts, ends, first_word = word_ranges(data, offsets, separators)
            distinct, example, word = np.unique(RangeHasher(data)(starts, ends), return_index=True, return_inverse=True)
            number = known.numbers(distinct, data, starts[example], ends[example])[word]
            # The end token stands behind the last word of each text like one more word.
            size = known.begin[number + 1] - known.begin[number]
            total = np.concatenate([[0], np.cumsum(size)])
            within = np.arange(total[-1]) - np.repeat(total[:-1], size)
            ids = np.insert(known.ids[np.repeat(known.begin[number], size) + within], total[first_word[1:]], np.uint32(end_id)).astype("<u4")
            length = np.diff(total[first_word]) + 1
            text_at = np.cumsum(length) - length
            count = -(-length // max_tokens)
            doc = np.repeat(np.arange(len(length)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * max_tokens
            own = np.minimum(length[doc] - start, max_tokens)
            at = text_at[doc] + start
            view = memoryview(ids).cast("B")
            sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + own).tolist())]
            columns = [chunk.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(own), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                edges = np.append(at, len(ids)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _places(columns: Iterator[tuple[pa.Array, pa.Array]], capacity: np.ndarray, rule: str, weights: np.ndarray) -> Iterator[pa.Array]:
    """Sequence and offset of each piece, from the groups and lengths of pieces; all else of a piece stays with Spark."""
    for group in sorted_groups((pa.RecordBatch.from_arrays([*c], names=["_group", "length"]) for c in columns), "_group"):
        sequence, offset = _best_fit(group.column("length").to_numpy(), capacity, rule, weights)
        name = sequence + (group.column("_group")[0].as_py() << 32)
        yield pa.StructArray.from_arrays([pa.array(name), pa.array(offset)], names=["sequence_id", "offset"])


def _best_fit(lengths: np.ndarray, capacity: np.ndarray, rule: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length; lengths come longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, name, used = np.zeros((64, 3)), np.zeros(64, np.int64), 0
    opened, weight = 0, weights / capacity ** 2
    shortest = lengths.min()
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[:used] - need
        score = (left * left) @ weight if rule == "norm" else -(room[:used] @ (need * weight))
        score[(left < 0).any(axis=1)] = np.inf
        best = int(score.argmin()) if used else 0
        if not used or score[best] == np.inf:
            if used == len(room):
                room, name = np.concatenate([room, np.zeros_like(room)]), np.concatenate([name, np.zeros_like(name)])
            best, used = used, used + 1
            room[best], name[best] = capacity, opened
            opened += 1
        sequence[i], offset[i] = name[best], capacity[0] - room[best, 0]
        room[best] -= need
        if room[best, 0] < shortest:  # full: the last open sequence takes its place in the list
            used -= 1
            room[best], name[best] = room[used], name[used]
    return sequence, offset
