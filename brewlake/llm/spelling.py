"""Grouping spelling variants: words that differ by one letter, and the frequent form behind rare ones.

Two words one edit apart have letter counts whose squared distance is at most two, so these distances, taken
from a matrix product of two blocks of counts, leave few pairs to compare letter by letter. Letters are dealt into a few
classes, and a block holds the words with the same number of letters of each class, hence of one length. One edit changes one
of these numbers by one, or two of them in opposite directions, so each block meets only the blocks next to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.words import text_chunks

#: Letters share this many counters by code point.
COUNTERS = 32
#: Classes of letters for a million words. Each ``FINER``-fold growth adds one, so that blocks stay small.
CLASSES, WORDS, FINER = 4, 1_000_000, 5
#: Words and letters of a block that are compared at once; a larger block is cut into tiles.
TILE_WORDS, TILE_LETTERS = 2048, 1 << 18
#: Words compared with a tile at once, so that their distances stay in a core's cache.
ROWS = 256
#: Pairs compared letter by letter at once.
PAIRS = 1 << 16


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of enough code points that occur often enough; null is no word."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def variant_forms(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Each distinct word with its near words and the form it is a variant of.

    ``words`` has one row for each occurrence of a ``word``. Two words are near if they differ by one inserted, deleted or
    replaced code point. A word's ``form`` is its most frequent near word (ties: the smallest), if that occurs at
    least ``times`` as often, else null. ``root`` is the end of the chain of forms, the word itself if it has none.
    Returns ``word, n, n_near, form, form_n, root``. Words that are null, too short or too rare are left out.
    """
    counted = word_counts(words, min_length, min_count).checkpoint()
    pairs = near_words(counted)
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    near = best.select("word", "n_near", F.col("_best.near").alias("_near"), (-F.col("_best.less")).alias("_near_n"))
    frequent = F.col("_near_n") >= times * F.col("n")
    formed = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("_near")).alias("form"), F.when(frequent, F.col("_near_n")).alias("form_n")).checkpoint()
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` to the end. Each round doubles the steps taken, and forms grow ``times``-fold a step, so rounds are few."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = steps.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        moved = steps.where("_moved").limit(1).count()
        steps = steps.drop("_moved")
        if not moved:
            return steps


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of near words among distinct ``word`` with count ``n``, both ways: ``word, near, near_n``."""
    classes = CLASSES + max(0, round(math.log(max(1, counted.count()) / WORDS, FINER)))
    blocks = [f"_c{i}" for i in range(classes)]
    placed = counted.select("word", "n").mapInArrow(
        lambda batches: _classed(batches, blocks), "word string, n long, " + ", ".join(f"{b} int" for b in blocks)).checkpoint()
    length = sum((F.col(b) for b in blocks), F.lit(0))
    tiles = F.greatest(F.ceil(F.count(F.lit(1)) / TILE_WORDS), F.ceil(F.sum(length) / TILE_LETTERS)).cast("int")
    sizes = placed.groupBy(*blocks).agg(tiles.alias("_tiles"))
    # A word lives in one tile of its own block, and visits the tiles before it there and all tiles of half the blocks next to it.
    sized = placed.join(sizes, blocks).withColumn("_tile", F.pmod(F.xxhash64("word"), F.col("_tiles")).cast("int"))
    home = sized.select(*blocks, "_tile", F.lit(0).alias("_visits"), "word", "n")
    inside = sized.where("_tile > 0").select(*blocks, F.explode(F.expr("sequence(0, _tile - 1)")).alias("_tile"), F.lit(1).alias("_visits"), "word", "n")
    moved = placed.select("word", "n", F.explode(F.array(*_neighbours(blocks))).alias("_to")).select("word", "n", "_to.*")
    beside = moved.join(sizes, blocks).select(
        *blocks, F.explode(F.expr("sequence(0, _tiles - 1)")).alias("_tile"), F.lit(1).alias("_visits"), "word", "n")
    cells = home.unionByName(inside).unionByName(beside)
    return cells.repartition(*blocks, "_tile").sortWithinPartitions(*blocks, "_tile", "_visits").mapInArrow(
        lambda batches: _near(batches, [*blocks, "_tile"]), "word string, near string, near_n long")


def _neighbours(blocks: list[str]) -> list[Column]:
    """Blocks one inserted letter away, and those one replaced letter away, the latter from one side only."""
    shift = lambda up, down: F.struct(*[(F.col(b) + int(i == up) - int(i == down)).cast("int").alias(b) if i in (up, down) else F.col(b)
                                        for i, b in enumerate(blocks)])
    return [shift(i, None) for i in range(len(blocks))] + [shift(i, j) for i in range(len(blocks)) for j in range(i)]


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, the word each belongs to, and the words' lengths."""
    texts = words.to_pylist()
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, np.repeat(np.arange(len(texts)), length), length


def _classed(batches: Iterator[pa.RecordBatch], blocks: list[str]) -> Iterator[pa.RecordBatch]:
    classes = len(blocks)
    for batch in batches:
        for chunk in text_chunks(batch, "word"):
            points, word, _ = _letters(chunk.column("word"))
            counts = np.bincount(word * classes + points % classes, minlength=classes * chunk.num_rows).reshape(-1, classes)
            columns = [pa.array(c.astype(np.int32)) for c in counts.T]
            yield pa.RecordBatch.from_arrays([*chunk.columns, *columns], ["word", "n", *blocks])


class _Block:
    """Words with their letter counts, and their letters in rows padded with zeros."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.words, self.n = rows.column("word"), rows.column("n")
        if isinstance(self.words, pa.ChunkedArray):
            self.words, self.n = self.words.combine_chunks(), self.n.combine_chunks()
        points, word, self.length = _letters(self.words)
        size = len(self.length)
        counts = np.bincount(word * COUNTERS + points % COUNTERS, minlength=COUNTERS * size).reshape(-1, COUNTERS)
        norm = (counts ** 2).sum(axis=1, keepdims=True)
        # Products of these two give squared distances. Short floats are exact for all but words of thousands of letters.
        self.exact = np.float32 if norm.max(initial=0) < 1 << 21 else np.float64
        self.left = np.hstack([-2 * counts, norm, np.ones_like(norm)])
        self.right = np.hstack([counts, np.ones_like(norm), norm])
        self.letters = np.zeros((size, int(self.length.max(initial=0)) + 1), np.uint32)
        self.letters[word, np.arange(len(points)) - np.repeat(np.cumsum(self.length) - self.length, self.length)] = points

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Pairs one edit apart, of a word here and one of ``other`` that is as long or one shorter."""
        kind = np.promote_types(self.exact, other.exact)
        left, right = self.left.astype(kind), other.right.astype(kind).T
        found = [np.flatnonzero(left[i:i + ROWS] @ right <= 2) + i * right.shape[1] for i in range(0, len(left), ROWS)]
        here, there = np.divmod(np.concatenate(found), right.shape[1])
        parts = [self._one_edit(other, here[i:i + PAIRS], there[i:i + PAIRS]) for i in range(0, len(here), PAIRS)]
        apart = np.concatenate([np.zeros(0, bool), *parts])
        return here[apart], there[apart]

    def _one_edit(self, other: _Block, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        a, b = self.letters[here], other.letters[there]
        width = min(a.shape[1], b.shape[1])
        same = a[:, :width] == b[:, :width]
        replaced = (self.length[here] == other.length[there]) & ((~same).sum(axis=1) == 1)
        # One letter more here: the rest behind the first difference equals the other word's rest from there on.
        first = np.where(same.all(axis=1), width, same.argmin(axis=1))
        last = min(a.shape[1] - 1, b.shape[1])
        rest = a[:, 1:last + 1] == b[:, :last]
        inserted = (self.length[here] == other.length[there] + 1) & (rest | (np.arange(last) < first[:, None])).all(axis=1)
        return replaced | inserted


def _near(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Compare the words that live in each tile with one another and with its visitors, who come after them."""
    tile, living, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.stack([batch.column(k).to_numpy() for k in [*keys, "_visits"]], axis=1)
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
            if tile != (now := tuple(place[start, :-1])):
                if living:
                    yield from _pairs(block := _Block(pa.Table.from_batches(living)), block)
                tile, living, block = now, [], None
            if not place[start, -1]:
                living.append(batch.slice(start, end - start))
                continue
            if living:
                block = _Block(pa.Table.from_batches(living))
                living = []
                yield from _pairs(block, block)
            for i in range(start, end, TILE_WORDS) if block else ():
                yield from _pairs(block, _Block(batch.slice(i, min(TILE_WORDS, end - i))))
    if living:
        yield from _pairs(block := _Block(pa.Table.from_batches(living)), block)


def _pairs(block: _Block, other: _Block) -> Iterator[pa.RecordBatch]:
    here, there = block.near(other)
    if other is block:  # every pair was found from both sides
        sides = [(block, here, block, there)]
    else:
        sides = [(block, here, other, there), (other, there, block, here)]
    for a, i, b, j in sides:
        if len(i):
            i, j = pa.array(i), pa.array(j)
            yield pa.RecordBatch.from_arrays([a.words.take(i), b.words.take(j), b.n.take(j)], ["word", "near", "near_n"])
