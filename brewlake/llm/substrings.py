"""Removal of passages that stood earlier in the corpus.

Documents are parsed as in relative Lempel-Ziv compression: from left to right,
each factor is the longest stretch that goes on as the text where its first 20
words first stood, and the next factor starts behind it. The reference is the
whole corpus before the current word, indexed in blocks. A chunk of documents is
first parsed against itself. What is new there is cut into runs of 20-word windows
that share their smallest six-word hash, and this hash names the reference block
to parse a run against: equal windows always bear equal names, so blocks of other
names hold no copy. Where a stock phrase with changing text around it would make a
name too common, each of its windows is a run of its own, named by its full hash.

A stretch under 20 words is no factor. At a factor's end, the windows that cross
it are looked up like any others, so a passage that several sources make up
together is found whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.words import RangeHasher, mixed, text_bytes, text_chunks, white_space_table, word_ranges

#: Words of the hash that names a block; any number below the window length gives the same result.
ANCHOR_WORDS = 6
#: Bytes kept of each window's hash. Hashes are compared only within a block's name, which holds 64 bits more.
HASH_BYTES = 6
#: Windows that a task compares at once.
GROUP_WINDOWS = 1_000_000
#: One document in so many is looked at to find names that more windows share. This settles how windows are dealt out,
#: not what is compared: equal windows meet under either name.
SAMPLED = 64

SPANS = "doc_id long, first int, windows int, source_id long, source_first int"
BLOCKS = f"anchor long, {SPANS}, hashes binary"


def copied_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Passages of at least ``window`` words that also stand earlier in the corpus, and where.

    Returns ``doc_id, first, words, source_id, source_first``: the first word (from 0) and
    the length of a passage, and the document and word where its copy starts. Passages
    from different sources may overlap by up to ``window - 1`` words. See ``factors`` for
    what counts as earlier and for odd rows.
    """
    # A passage may have been parsed in several reference blocks; its parts have the same source and follow each other.
    line = Window.partitionBy("doc_id", "source_id", F.col("source_first") - F.col("first")).orderBy("first")
    before = F.lag(F.col("first") + F.col("windows")).over(line)
    parts = factors(documents, window).distinct().withColumn("_new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    return parts.withColumn("_part", F.sum("_new").over(line)).groupBy(
        "doc_id", "source_id", (F.col("source_first") - F.col("first")).alias("_shift"), "_part"
    ).agg(F.min("first").alias("first"), F.sum("windows").alias("windows"), F.min("source_first").alias("source_first")).select(
        "doc_id", "first", (F.col("windows") + window - 1).alias("words"), "source_id", "source_first")


def factors(documents: DataFrame, window: int = 20) -> DataFrame:
    """Lempel-Ziv factors of every document, parsed against the corpus before it.

    Returns ``doc_id, first, windows, source_id, source_first``: a factor starts at word
    ``first`` (from 0), spans ``windows`` consecutive windows of ``window`` words and
    is a copy of what starts at word ``source_first`` of document ``source_id``. Earlier means in
    a document with a smaller ``doc_id``, or earlier in the same one.
    Documents without an id, null texts and texts under ``window`` words give
    no rows. A row that is repeated whole is no repeat of itself.
    """
    return named_blocks(documents, window).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_parsed_blocks, SPANS)


def named_blocks(documents: DataFrame, window: int) -> DataFrame:
    """Blocks of all documents, under names that few enough windows share for one task to hold them."""
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInArrow(
        lambda batches: _blocks(batches, window, np.zeros(0, np.uint64)), BLOCKS)
    # Half the limit, as a sample may hold less than its share.
    common = sample.where("windows = 0").groupBy("anchor").agg(F.sum(F.length("hashes")).alias("bytes")).where(
        F.col("bytes") > GROUP_WINDOWS * HASH_BYTES / SAMPLED / 2).select("anchor").collect()
    split = np.sort(np.array([r.anchor for r in common], np.int64).view(np.uint64))
    return texts.mapInArrow(lambda batches: _blocks(batches, window, split), BLOCKS)


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the words covered by a repeated window.

    Returns ``doc_id, n_words, n_removed, text, kept_sha256``: ``text`` holds the
    kept words joined by one space. A null text counts as empty. Documents
    without an id are returned whole. If different texts share an id, what is
    a repeat at a position of one is removed there from each.
    """
    spans = factors(documents, window).groupBy("doc_id").agg(
        F.collect_list("first").alias("first"), F.collect_list("windows").alias("windows")
    )
    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        lambda batches: _kept(batches, window), "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"
    )


def _smallest_over(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(out) - (width - span)], out[width - span:]) if width > span else out


def _parse(keys: np.ndarray, doc_id: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy parse of windows in corpus order, each against all before it: start, length and source of every factor.

    All three count windows. Those outside any factor have no earlier copy.
    """
    none = np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    oldest = np.empty(len(keys), np.int64)
    oldest[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(keys))))]
    copies = np.flatnonzero((doc_id[oldest] != doc_id) | (position[oldest] != position))
    if not len(copies):
        return none, none, none
    source = oldest[copies]
    goes_on = np.zeros(len(keys), bool)
    goes_on[:-1] = (doc_id[1:] == doc_id[:-1]) & (position[1:] == position[:-1] + 1)
    # Neighbours whose oldest copies are neighbours too form a run: a factor that starts anywhere in it has the same end.
    new = np.ones(len(copies), bool)
    new[1:] = (copies[1:] != copies[:-1] + 1) | (source[1:] != source[:-1] + 1) | ~goes_on[copies[:-1]] | ~goes_on[source[:-1]]
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(copies)))
    start, origin = copies[head], source[head]
    # A source may go on to agree where a still older copy of the later windows exists.
    text_end = np.flatnonzero(~goes_on) + 1
    room = np.minimum(*(text_end[np.searchsorted(text_end, x, side="right")] - x for x in (start, origin)))
    longer = np.flatnonzero(size < room)
    longer = longer[keys[start[longer] + size[longer]] == keys[origin[longer] + size[longer]]]
    if len(longer):
        ranges = RangeHasher(keys)
        step = 1 << int(room[longer].max()).bit_length()
        while step:
            tried = size[longer] + step
            fits = np.flatnonzero(tried <= room[longer])
            a, b, n = start[longer[fits]], origin[longer[fits]], tried[fits]
            size[longer[fits[ranges(a, a + n) == ranges(b, b + n)]]] += step
            step >>= 1
    end = start + size
    following = np.searchsorted(copies, end)
    run_after = (np.cumsum(new) - 1)[np.minimum(following, len(copies) - 1)].tolist()
    start_after = np.append(copies, len(keys))[following].tolist()
    runs, starts, run, at = [], [], 0, int(copies[0])
    while at < len(keys):
        runs.append(run)
        starts.append(at)
        run, at = run_after[run], start_after[run]
    first = np.array(starts)
    return first, end[runs] - first, origin[runs] + first - start[runs]


def _blocks(batches: Iterator[pa.RecordBatch], window: int, split: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each chunk's own factors, and the runs of windows that are new in it, under the names of their reference blocks.

    Windows whose smallest hash is in ``split`` are named by their full hash instead.

    Of a passage that stands in very many documents, only one copy a chunk is
    therefore sent on, whatever the number of copies.
    """
    separators, anchor_words = white_space_table(), min(ANCHOR_WORDS, window)
    for batch in batches:
        for chunk in text_chunks(batch):
            chunk = chunk.take(np.argsort(chunk.column("doc_id").to_numpy(), kind="stable"))
            ids = chunk.column("doc_id").to_numpy()
            data, offsets = text_bytes(chunk.column("text"))
            starts, ends, first_word = word_ranges(data, offsets, separators)
            if len(starts) < window:
                continue
            words = RangeHasher(RangeHasher(data)(starts, ends))
            at = np.arange(len(starts) - window + 1)
            doc = np.searchsorted(first_word, at, side="right") - 1
            whole = at + window <= first_word[doc + 1]
            hashes = words(at, at + window)
            grams = np.arange(len(starts) - anchor_words + 1)
            anchors = _smallest_over(words(grams, grams + anchor_words), window - anchor_words + 1)
            at, doc, hashes, anchors = at[whole], doc[whole], hashes[whole], anchors[whole]
            if not len(at):
                continue
            if len(split):
                anchors = np.where(np.isin(anchors, split), mixed(hashes ^ anchors), anchors)
            position, owner = at - first_word[doc], ids[doc]
            start, size, source = _parse(hashes, owner, position)
            depth = np.bincount(start, minlength=len(at) + 1) - np.bincount(start + size, minlength=len(at) + 1)
            fresh = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            new = np.ones(len(fresh), bool)
            new[1:] = (anchors[fresh[1:]] != anchors[fresh[:-1]]) | (at[fresh[1:]] != at[fresh[:-1]] + 1) | (
                doc[fresh[1:]] != doc[fresh[:-1]])
            cuts = np.flatnonzero(new)
            head = fresh[cuts]
            kept = hashes[fresh].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            ends_at = (np.append(cuts, len(fresh)) * HASH_BYTES).astype(np.int32)
            runs = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(ends_at), pa.py_buffer(kept)])
            yield _rows(anchors[head], owner[head], position[head], hashes=runs)
            # Factors found here need no reference block, so they are dealt out by position.
            yield _rows(mixed(start.astype(np.uint64)), owner[start], position[start], size, owner[source], position[source])


def _rows(anchor: np.ndarray, doc_id: np.ndarray, first: np.ndarray, windows: np.ndarray | None = None,
          source_id: np.ndarray | None = None, source_first: np.ndarray | None = None,
          hashes: pa.Array | None = None) -> pa.RecordBatch:
    zero = np.zeros(len(anchor), np.int64)
    spans = _spans(doc_id, first, *(zero if x is None else x for x in (windows, source_id, source_first)))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), *spans.columns, pa.array([b""] * len(anchor), pa.binary()) if hashes is None else hashes],
        names=["anchor", *spans.schema.names, "hashes"])


def _parsed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of the runs in each reference block; reads blocks in order of their name, several at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        names = batch.column("anchor").to_numpy()
        if sum(x.column("hashes").nbytes for x in held) < GROUP_WINDOWS * HASH_BYTES or names[0] == names[-1]:
            continue
        last = int(np.searchsorted(names, names[-1]))
        held[-1] = batch.slice(0, last)
        yield from _parsed(held)
        held = [batch.slice(last)]
    yield from _parsed(held)


def _parsed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not sum(x.num_rows for x in held):
        return
    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    anchor, doc_id, first, windows = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "first", "windows"))
    yield table.filter(pa.array(windows > 0)).select(["doc_id", "first", "windows", "source_id", "source_first"])
    data, offsets = text_bytes(table.column("hashes"))
    size = np.diff(offsets) // HASH_BYTES
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
    order = np.lexsort((first, doc_id))
    row = np.repeat(order, size[order])
    place = np.arange(len(row)) - np.repeat(np.cumsum(size[order]) - size[order], size[order])
    keys = wide.view("<u8").ravel()[offsets[row] // HASH_BYTES + place] ^ mixed(anchor.view(np.uint64))[row]
    owner, position = doc_id[row], first[row] + place
    start, length, source = _parse(keys, owner, position)
    yield _spans(owner[start], position[start], length, owner[source], position[source])


def _spans(doc_id: np.ndarray, first: np.ndarray, windows: np.ndarray, source_id: np.ndarray,
           source_first: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(source_id),
         pa.array(source_first.astype(np.int32))],
        names=["doc_id", "first", "windows", "source_id", "source_first"],
    )


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    separators = white_space_table()
    for batch in batches:
        for chunk in text_chunks(batch):
            data, offsets = text_bytes(chunk.column("text"))
            starts, ends, first_word = word_ranges(data, offsets, separators)
            total = np.diff(first_word)
            first = chunk.column("first")
            doc = np.repeat(np.arange(len(chunk)), first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begin = first_word[doc] + first.flatten().to_numpy()
            end = np.minimum(begin + chunk.column("windows").flatten().to_numpy() + window - 1, first_word[doc + 1])
            begin = np.minimum(begin, end)
            depth = np.bincount(begin, minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1)
            keep = np.cumsum(depth)[:-1] == 0
            # A kept word takes the separator behind it along, as a space, unless it ends its text.
            tails = np.minimum(ends + 1, offsets[np.repeat(np.arange(len(total)), total) + 1])[keep]
            edges = np.zeros(len(data) + 1, np.int8)
            edges[starts[keep]] += 1
            edges[tails] -= 1
            chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            out = np.where(separators[data], np.uint8(32), data)[chosen].tobytes()
            length = np.concatenate([[0], np.cumsum(chosen)])[offsets] if len(data) else np.zeros(len(offsets), np.int64)
            texts = [out[a:b].removesuffix(b" ") for a, b in zip(length[:-1], length[1:])]
            gone = np.add.reduceat(np.append(~keep, False), np.minimum(first_word[:-1], len(keep))) if len(keep) else total * 0
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array(total), pa.array(np.where(total > 0, gone, 0).astype(np.int64)),
                pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
            ], names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])
