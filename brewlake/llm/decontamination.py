"""Benchmark passages inside training documents, also reworded ones.

Benchmark passages are indexed by latent semantic analysis: a randomised SVD of their
TF-IDF vectors, with document frequencies counted over the whole corpus. Every passage
of every document is projected into the latent space and compared with all benchmark
passages by cosine. A long benchmark passage is searched for in overlapping parts. What
comes near is then compared word by word: the longest common subsequence must cover most
of the whole benchmark passage, and its answer must be there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.words import RangeHasher, lower_table, text_bytes, text_chunks, word_character_table, word_ranges

#: Corpus passages are pairs of neighbouring blocks of this many words.
BLOCK_WORDS = 16
#: Benchmark passages searched for in one pass over the corpus; more take more passes. They share few words,
#: so the latent space needs about as many dimensions as there are passages.
ITEMS_AT_ONCE = 256
#: Longer benchmark passages are searched for in parts of PART_WORDS, each overlapping the next by half at least, as a
#: pair of blocks holds too little of a long passage to come near it. So many parts are searched for at once.
WHOLE_WORDS, PART_WORDS, PARTS_AT_ONCE = 48, 2 * BLOCK_WORDS, 512
POWER_STEPS = 3
#: Words in over a tenth of the documents (and this many) are left out, unless an item would keep fewer than MIN_WORDS.
COMMON_DOCUMENTS, MIN_WORDS = 1000, 5
#: Blocks whose words' vectors a task holds at once.
BLOCKS_AT_ONCE = 1024
#: Least cosine in the latent space, and least share of the weight of the benchmark passage or its part, of a candidate.
NEAR, COVERED = 0.4, 0.3

LEAKS = "doc_id long, item_id long, first_word long, overlap double, answer_overlap double"


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_overlap: float = 0.6,
                    min_answer: float = 0.5) -> DataFrame:
    """Find where documents hold passages of ``benchmark`` (``item_id, text``, and ``answer`` if it has one).

    Returns one row per document and item: ``first_word`` of the place that fits best,
    ``overlap`` (share of the item's words found there in order) and ``answer_overlap``
    (the same for its answer, or for its last quarter where no answer is given).
    Case, punctuation and inserted words don't matter. Null and empty texts on either side
    match nothing; documents and items without an id are not searched.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null").select("item_id", "text", answer.alias("answer")).distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        leaks = _search(texts, part, min_overlap, min_answer)
        found = leaks if found is None else found.unionByName(leaks)
    best = F.max_by(F.struct("first_word", "overlap", "answer_overlap"), F.struct("overlap", "answer_overlap", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("at")).select("doc_id", "item_id", "at.*")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = benchmark_leaks(documents, benchmark, **limits).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def _search(texts: DataFrame, items: DataFrame, min_overlap: float, min_answer: float) -> DataFrame:
    rows = items.collect()  # at most ITEMS_AT_ONCE
    index = _Index([r.item_id for r in rows], [r.text for r in rows], [r.answer for r in rows])
    if not len(index.vocabulary):
        return texts.sparkSession.createDataFrame([], LEAKS)
    counted = texts.mapInArrow(lambda batches: _frequencies(batches, index.vocabulary), "word int, documents long")
    frequency, total = np.zeros(len(index.vocabulary)), 0
    for r in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect():
        if r.word < 0:
            total = r.n
        else:
            frequency[r.word] = r.n
    weight = np.log((1 + total) / (1 + np.minimum(frequency, total))) + 1e-3
    rare = frequency <= max(COMMON_DOCUMENTS, total / 10)
    parts = [(i, part) for i, item in enumerate(index.items) for part in _parts(item)]
    for _, part in parts:
        if rare[part].sum() < MIN_WORDS:
            rare[part] = True
    found = None
    for at in range(0, len(parts), PARTS_AT_ONCE):
        space = _Space(texts.sparkSession, parts[at:at + PARTS_AT_ONCE], np.where(rare, weight, 0))
        leaks = texts.mapInArrow(lambda batches, space=space: _leaks(batches, index, space, min_overlap, min_answer), LEAKS)
        found = leaks if found is None else found.unionByName(leaks)
    return found if found is not None else texts.sparkSession.createDataFrame([], LEAKS)


def _parts(item: np.ndarray) -> list[np.ndarray]:
    """The stretches in which a benchmark passage is searched for: itself, or parts that cover it."""
    if len(item) <= WHOLE_WORDS:
        return [item] if len(item) else []
    last = len(item) - PART_WORDS
    return [item[a:a + PART_WORDS] for a in np.linspace(0, last, -(-last // BLOCK_WORDS) + 1).astype(int).tolist()]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in small letters without punctuation, and the first word of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first_word = word_ranges(data, offsets, word_character_table())
    return RangeHasher(lower_table()[data])(starts, ends), first_word


class _Index:
    """The benchmark passages as words numbered within their own vocabulary."""

    def __init__(self, ids: list[int], texts: list[str], answers: list[str | None]):
        hashes, first = _words(pa.array(texts, pa.string()))
        given, given_first = _words(pa.array(answers, pa.string()))
        self.vocabulary, numbers = np.unique(np.append(hashes, given), return_inverse=True)
        self.ids = ids
        self.items = [numbers[a:b] for a, b in zip(first[:-1], first[1:])]
        self.answers = []
        for item, a, b in zip(self.items, given_first[:-1], given_first[1:]):
            self.answers.append(numbers[len(hashes) + a:len(hashes) + b] if b > a else item[-max(1, len(item) // 4):])


class _Space:
    """The latent space of some parts of benchmark passages, over the words with a weight in them."""

    def __init__(self, spark, parts: list[tuple[int, np.ndarray]], weight: np.ndarray):
        self.item = np.array([i for i, _ in parts])
        held = [part[weight[part] > 0] for _, part in parts]
        self.words = np.unique(np.concatenate(held))
        self.parts = [np.searchsorted(self.words, part) for part in held]
        self.weight = weight[self.words]
        self.latent = _randomised_svd(spark, self.parts, self.weight) * self.weight[:, None]


def find(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Number of each word in a sorted vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


class _Finder:
    """As ``find``, for very many words: a bit table turns most of them away first."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.seen = np.zeros(1 << 20, bool)
        self.seen[vocabulary >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words, and their numbers."""
        place = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        number = find(hashes[place], self.vocabulary)
        return place[number >= 0], number[number >= 0]


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold each word, and under -1 all documents; one small table a task."""
    finder, counts, total = _Finder(vocabulary), np.zeros(len(vocabulary), np.int64), 0
    for batch in batches:
        for chunk in text_chunks(batch):
            hashes, first_word = _words(chunk.column("text"))
            place, number = finder(hashes)
            doc = np.searchsorted(first_word, place, side="right") - 1
            held = np.zeros((len(chunk), len(vocabulary)), bool) if len(chunk) * len(vocabulary) < 1 << 25 else None
            if held is not None:
                held[doc, number] = True
                counts += held.sum(axis=0)
            else:
                counts += np.bincount(np.unique(doc * len(vocabulary) + number) % len(vocabulary), minlength=len(vocabulary))
            total += len(chunk)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1).astype(np.int32)), pa.array(np.append(counts[some], total))],
                                     names=["word", "documents"])


def _randomised_svd(spark, parts: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the benchmark's TF-IDF matrix.

    Each step multiplies a random basis by the matrix and its transpose. Spark's tasks
    hold rows of the matrix and add up their shares; only the narrow basis comes back.
    """
    size = len(weight)
    rank = min(len(parts), size)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, rank)))[0]
    rows = spark.createDataFrame([(x.tolist(),) for x in parts], "words array<int>").repartition(
        max(1, len(parts) // 2000)
    ).cache()

    def share(batches, basis):
        total = np.zeros_like(basis)
        for batch in batches:
            words = batch.column("words")
            item = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
            number = words.flatten().to_numpy()
            weighted = basis[number] * weight[number, None]
            image = np.zeros((len(words), basis.shape[1]))
            np.add.at(image, item, weighted)
            np.add.at(total, number, image[item] * weight[number, None])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["share"])

    for _ in range(POWER_STEPS):
        parts = rows.mapInArrow(lambda batches, b=basis: share(batches, b), "share binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(r.share).reshape(basis.shape) for r in parts))[0]
    rows.unpersist()
    return basis


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with a row of the table as the bits of one number."""
    where: dict[int, int] = {}
    for i, w in enumerate(one.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for w in other.tolist():
        if match := row & where.get(w, 0):
            row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def _sums(latent: np.ndarray, number: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Summed vectors of each block's words. Few blocks at a time: texts full of known words would need a vector for each word."""
    sums, edges = np.empty((len(head), latent.shape[1]), latent.dtype), np.append(head, len(number))
    for at in range(0, len(head), BLOCKS_AT_ONCE):
        some = head[at:at + BLOCKS_AT_ONCE]
        sums[at:at + len(some)] = np.add.reduceat(latent[number[some[0]:edges[at + len(some)]]], some - some[0], axis=0)
    return sums


def _leaks(batches: Iterator[pa.RecordBatch], index: _Index, space: _Space, min_overlap: float,
           min_answer: float) -> Iterator[pa.RecordBatch]:
    finder, latent = _Finder(index.vocabulary[space.words]), space.latent.astype(np.float32)
    own = np.array([space.latent[x].sum(axis=0) for x in space.parts], np.float32)
    norm = np.linalg.norm(own, axis=1)
    norm[norm == 0] = np.inf
    own = (own / norm[:, None]).T
    # A word adds at most this to a passage's product with any item, so light passages need no projection.
    most = np.max([np.bincount(x, minlength=len(space.words)) for x in space.parts], axis=0) * space.weight ** 2
    least = COVERED * norm.min() ** 2
    for batch in batches:
        for chunk in text_chunks(batch):
            ids = chunk.column("doc_id").to_numpy()
            hashes, first_word = _words(chunk.column("text"))
            place, number = finder(hashes)
            if not len(place):
                continue
            doc = np.searchsorted(first_word, place, side="right") - 1
            block = (place - first_word[doc]) // BLOCK_WORDS + first_word[doc]  # unique: a text has fewer blocks than words
            head = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            own_block = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(block))))
            block, doc = block[head], doc[head]
            follows = np.append((block[1:] == block[:-1] + 1) & (doc[1:] == doc[:-1]), False)
            weight = np.add.reduceat(most[number], head)
            heavy = weight + np.where(follows, np.append(weight[1:], 0), 0) >= least
            needed = heavy | np.append(False, (heavy & follows)[:-1])
            if not heavy.any():
                continue
            row = np.cumsum(needed) - 1
            within = needed[own_block]
            number = number[within]
            sums = _sums(latent, number, np.flatnonzero(np.diff(own_block[within], prepend=-1)))
            heavy = np.flatnonzero(heavy)
            rows: dict[tuple[int, int], tuple] = {}
            for at in range(0, len(heavy), 8192):
                some = heavy[at:at + 8192]
                passage = sums[row[some]]
                passage[follows[some]] += sums[row[some[follows[some]] + 1]]
                length = np.linalg.norm(passage, axis=1)
                a, b = np.nonzero(passage @ own >= np.maximum(NEAR * length[:, None], COVERED * norm[None, :]))
                for p, i in dict.fromkeys(zip(some[a].tolist(), space.item[b].tolist())):
                    d, item = doc[p], index.items[i]
                    first = first_word[d] + (block[p] - first_word[d]) * BLOCK_WORDS
                    begin, end = max(first_word[d], first - len(item)), min(first_word[d + 1], first + 2 * BLOCK_WORDS + len(item))
                    context = find(hashes[begin:end], index.vocabulary)
                    overlap = common_words(item, context) / len(item)
                    if overlap < min_overlap:
                        continue
                    answer = common_words(index.answers[i], context) / len(index.answers[i])
                    if answer >= min_answer and (overlap, answer) > rows.get((d, i), ((0, 0),))[0]:
                        rows[d, i] = (overlap, answer), int(begin - first_word[d])
            if rows:
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[d] for d, _ in rows], pa.int64()), pa.array([index.ids[i] for _, i in rows], pa.int64()),
                    pa.array([x[1] for x in rows.values()], pa.int64()),
                    pa.array([x[0][0] for x in rows.values()], pa.float64()), pa.array([x[0][1] for x in rows.values()], pa.float64()),
                ], names=["doc_id", "item_id", "first_word", "overlap", "answer_overlap"])
