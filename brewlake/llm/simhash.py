"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared around anchor points. The 64 bits are cut into three
parts; each part is covered by the words of the binary Golay code of length
23, so exactly one anchor lies within 3 bits of any value. Of two fingerprints
that differ in at most ``d`` bits, some part differs in at most ``d // 3``, and
there the second lies within ``3 + d // 3`` bits of the first one's anchor.
Sending each fingerprint to every anchor that near therefore brings all
pairs together.

Around an anchor, the bits outside its part are cut into ``d + k`` blocks. Near
fingerprints agree in at least ``k`` of them, so only those that do are compared; ``k``
rises with the number of fingerprints, and comparisons don't rise with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.links import Forest, sorted_groups
from brewlake.llm.words import lower_table, text_bytes, text_chunks, white_space_table, word_ranges
from brewlake.operators.components import connected_components

#: First bit and width of the parts.
PARTS = ((0, 21), (21, 21), (42, 22))
CODE_LENGTH, CODE_RADIUS, GENERATOR = 23, 3, 0b110001110101
#: Fingerprints around one anchor that a task compares; larger cells are shared out by blocks of bits.
CELL_ROWS = 200_000
#: Fingerprint pairs compared at once inside a task.
PAIRS = 1 << 21


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """SimHash of every whole text: ``doc_id, fingerprint`` (64 bits as a long).

    ASCII capitals count as small letters. A bit is set if it is set in over half
    of the XXH64 hashes (seed 42) of the text's shingles, repeats included. A text
    with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), "doc_id long, fingerprint long"
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id``, one row per row of ``documents``;
    ``component_id`` is the smallest id in the group. Rows that share an id keep a
    fingerprint each and are grouped by it. A row without an id is in a group like
    any other but never names it; a group of such rows alone has no name (null).
    """
    marks = fingerprints(documents, shingle_words).checkpoint()
    texts = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(texts.where("node is not null"), max_bits))
    named = texts.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(texts: DataFrame, max_bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a, b`` between nodes of ``node, fingerprint`` that keep all near fingerprints connected.

    Cells of over ``cell_rows`` fingerprints are shared out: each fingerprint goes to one share for each of
    ``max_bits + 1`` blocks of its bits, by the block's value. Near ones agree in a block and meet there.
    """
    near = texts.select("node", "fingerprint").mapInArrow(
        lambda batches: _around_anchors(batches, max_bits // len(PARTS)), "cell int, own boolean, node long, fingerprint long"
    )
    # At most 3 * 4096 cells, whatever the corpus.
    shares = near.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("shares"))
    width = -(-(64 - PARTS[0][1]) // (max_bits + 1))
    block = lambda i: F.shiftright("_rest", i * width).bitwiseAND(F.lit((1 << width) - 1))
    share = lambda i: (F.lit(i) * F.col("shares") + F.pmod(F.xxhash64(block(i)), F.col("shares"))).cast("int")
    dealt = near.join(F.broadcast(shares), "cell").withColumn("_rest", _outside_part()).select(
        "cell", "own", "node", "fingerprint",
        F.explode(F.when(F.col("shares") > 1, F.array(*map(share, range(max_bits + 1)))).otherwise(F.array(F.lit(0)))).alias("share"))
    return dealt.repartition("cell", "share").sortWithinPartitions("cell", "share").mapInArrow(
        lambda batches: _compare(batches, max_bits), "a long, b long")


def _outside_part() -> Column:
    """The bits of ``fingerprint`` outside the part that ``cell`` belongs to, moved together."""
    mark, rest = F.col("fingerprint"), F.lit(None).cast("long")
    for part, (shift, width) in enumerate(PARTS):
        above = F.shiftleft(F.shiftrightunsigned(mark, shift + width), shift) if shift + width < 64 else F.lit(0)
        rest = F.when(F.shiftright("cell", 12) == part, above.bitwiseOR(mark.bitwiseAND(F.lit((1 << shift) - 1)))).otherwise(rest)
    return rest


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    separators, lower, digest = white_space_table(), lower_table(), xxhash.xxh64_intdigest
    lanes = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
    for batch in batches:
        for chunk in text_chunks(batch):
            data, offsets = text_bytes(chunk.column("text"))
            starts, ends, first_word = word_ranges(data, offsets, separators)
            words = np.diff(first_word)
            shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
            # All words joined by single spaces; a shingle is then one range.
            size = ends - starts
            place = np.concatenate([[0], np.cumsum(size + 1)])
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] = 1
            inside[ends] -= 1
            joined = np.full(place[-1], 32, np.uint8)
            gaps = np.zeros(place[-1] + 1, np.int8)
            gaps[place[:-1]] = 1
            gaps[place[:-1] + size] = -1
            joined[np.cumsum(gaps[:-1], dtype=np.int8).astype(bool)] = lower[data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
            doc = np.repeat(np.arange(len(words)), shingles)
            head = first_word[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
            tail = np.minimum(head + shingle_words, first_word[doc + 1]) - 1
            text = joined.tobytes()
            hashes = np.array([digest(text[a:b], 42) for a, b in zip(place[head].tolist(), (place[tail] + size[tail]).tolist())], "<u8")
            marks = np.zeros(len(words), np.uint64)
            if len(hashes):
                # Byte lanes count up to 255 shingles each; the counts are then added up by document.
                in_doc = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
                cuts = np.flatnonzero(in_doc % 255 == 0)
                split = hashes.view(np.uint8).reshape(-1, 8)
                counts = np.concatenate(
                    [np.add.reduceat(lanes[split[:, i]], cuts).view(np.uint8).reshape(-1, 8) for i in range(8)], axis=1
                ).astype(np.int64)
                own = np.flatnonzero(shingles)
                total = np.add.reduceat(counts, np.searchsorted(doc[cuts], own), axis=0)
                bits = (2 * total > shingles[own][:, None]).astype(np.uint8)
                marks[own] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the code's generator: equal for values that differ by a code word."""
    out = np.zeros(len(values), np.int64)
    rest = 1
    for bit in range(CODE_LENGTH):
        out ^= np.where(values >> bit & 1, rest, 0)
        rest <<= 1
        if rest >> 11:
            rest ^= GENERATOR
    return out


@lru_cache(maxsize=4)
def _steps_to_anchors(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each remainder, the changes of at most ``radius`` bits that lead to an anchor, and their number of bits."""
    changes = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(CODE_LENGTH), n)])
    key = _syndromes(changes)
    order = np.argsort(key, kind="stable")
    return changes[order], np.bitwise_count(changes[order]), np.searchsorted(key[order], np.arange(2049))


def _around_anchors(batches: Iterator[pa.RecordBatch], slack: int) -> Iterator[pa.RecordBatch]:
    changes, bits, begin = _steps_to_anchors(CODE_RADIUS + slack)
    for batch in batches:
        mark = batch.column("fingerprint").to_numpy().view(np.uint64)
        node = batch.column("node").to_numpy()
        for part, (shift, width) in enumerate(PARTS):
            value = (mark >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
            key = _syndromes(value)
            number = begin[key + 1] - begin[key]
            row = np.repeat(np.arange(len(mark)), number)
            step = begin[key][row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            # A code word is known by its upper 12 bits.
            anchor = (value[row] ^ changes[step]) >> 11
            yield pa.RecordBatch.from_arrays([
                pa.array((part << 12 | anchor).astype(np.int32)), pa.array(bits[step] <= CODE_RADIUS),
                pa.array(node[row]), pa.array(mark[row].view(np.int64)),
            ], names=["cell", "own", "node", "fingerprint"])


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "cell", "share"):
        mark = group.column("fingerprint").to_numpy().view(np.uint64)
        node = group.column("node").to_numpy()
        forest = Forest(len(mark))
        agreeing = agreeing_blocks(len(mark), max_bits)
        if agreeing:
            shift, width = PARTS[group.column("cell")[0].as_py() >> 12]
            for a, b in _pairs_by_blocks(mark, shift, width, max_bits, agreeing):
                forest.link(a, b)
        else:
            own = np.flatnonzero(group.column("own").to_numpy())
            rows = max(1, PAIRS // len(mark))
            for at in range(0, len(own), rows):
                some = own[at:at + rows]
                a, b = np.nonzero(np.bitwise_count(mark[some][:, None] ^ mark[None, :]) <= max_bits)
                forest.link(some[a], b)
        a, b = forest.edges()
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])


def block_cost(rows: int, max_bits: int, agreeing: int) -> float:
    """Expected comparisons among fingerprints that agree in ``agreeing`` of ``max_bits + agreeing`` blocks, sorting included."""
    if not agreeing:
        return rows * rows / 2
    bits = (64 - PARTS[-1][1]) * agreeing / (max_bits + agreeing)
    return comb(max_bits + agreeing, agreeing) * (50 * rows + rows * rows / 2 / 2**bits)


def agreeing_blocks(rows: int, max_bits: int) -> int:
    """The number of agreeing blocks that takes the fewest comparisons; 0 compares all."""
    return min(range(7), key=lambda k: block_cost(rows, max_bits, k))


def _pairs_by_blocks(mark: np.ndarray, shift: int, width: int, max_bits: int, agreeing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of at most ``max_bits`` different bits, found where enough blocks outside the anchor's part agree."""
    outside = [b for b in range(64) if not shift <= b < shift + width]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(outside, max_bits + agreeing)]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for chosen in combinations(blocks, agreeing):
        key = mark & np.uint64(sum(chosen))
        order = np.argsort(key)
        key, at, step = key[order], np.arange(len(mark)), 0
        while True:  # each row with the next one, the one after that and so on, while their keys are equal
            step += 1
            at = at[:np.searchsorted(at, len(mark) - step)]
            at = at[key[at] == key[at + step]]
            if not len(at):
                break
            a, b = order[at], order[at + step]
            near = np.bitwise_count(mark[a] ^ mark[b]) <= max_bits
            if near.any():
                found.append((a[near], b[near]))
                held += len(found[-1][0])
                if held > PAIRS:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, held = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))
