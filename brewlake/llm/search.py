"""Ranked lexical search: the best documents for each of many queries.

Documents are dealt into shards of about ``SHARD_POSTINGS`` postings, and every query is answered in each. There, each
posting list has a sparse table that gives the largest impact in any range of documents by two look-ups.
The sum of these maxima over a query's terms bounds every score in a range. Ranges are taken best first and split at the
document of largest impact; a range whose bound is below the results found so far is never opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.words import RangeHasher, lower_table, text_bytes, text_chunks, word_character_table, word_ranges

#: Postings that a shard holds in memory, and queries that are answered together.
SHARD_POSTINGS, BLOCK_QUERIES = 1_000_000, 1_000
#: Documents of a range that are scored rather than split further, and ranges opened at once.
LEAF, OPENED = 128, 64
#: Query terms up to which they are sent to every task (16 bytes each); more of them are joined by a shuffle.
SENT_TERMS = 1_000_000
#: Words hashed at once.
HASHED = 1 << 18

POSTINGS = "_row long, _id long, _length long, _term long, _times long"


def search(documents: DataFrame, queries: DataFrame, results: int = 10, query_id: str = "item_id") -> DataFrame:
    """The ``results`` documents that score highest for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z in small letters. A term weighs
    more the fewer documents hold it, and counts less the longer a document is and the more often it is repeated there:

    - weight = floor(1000 ln((2 N + 2) / (2 df + 1))), for N documents with a term, df of them with this one
    - length norm m = 25 + 75 n N div L, for n terms in the document and L in all
    - impact = weight (10^9 tf div (1000 tf + 8 m)), added up for each time the query has the term

    Only scores above 0 are returned; equal ones rank by ``doc_id``. Documents or queries that are null or have
    no term find nothing. Rows of documents that share an id are documents of their own, and those without an id
    rank last among equals. Queries that share an id are one query, in which equal texts count once.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("_id"), "text")
    asked = queries.select(F.col(query_id).alias("_query"), "text").distinct()
    number_of = F.xxhash64(F.col("_query").cast("string"))
    wanted = _postings(asked.select(number_of.alias("_row"), F.lit(None).cast("long").alias("_id"), "text")).where("_term <> 0").groupBy(F.col("_row").alias("_asked"), "_term").agg(
        F.sum("_times").alias("_asked_times"))
    blocks = 1 + queries.count() // BLOCK_QUERIES
    wanted = wanted.withColumn("_block", F.pmod("_asked", F.lit(blocks)).cast("int")).checkpoint()
    # Term 0 stands for the document itself, and carries its length.
    terms = wanted.select("_term", "_block").distinct()
    sent = F.broadcast if wanted.count() <= SENT_TERMS else lambda table: table
    itself = documents.sparkSession.createDataFrame([(0, -1)], "_term long, _block int")
    found = _postings(rows).join(sent(terms.unionByName(itself)), "_term").checkpoint()

    size = found.where("_block = -1").agg(F.count(F.lit(1)), F.coalesce(F.sum("_length"), F.lit(1))).first()
    number, length = (F.lit(v).cast("long") for v in size)
    held = found.where("_block >= 0")
    weights = held.groupBy("_term", "_block").agg(F.count(F.lit(1)).alias("_df")).select(
        "_term", "_block", F.floor(1000 * F.ln((2 * number + 2) / (2 * F.col("_df") + 1))).alias("_weight"))
    norm = F.lit(25) + F.call_function("div", 75 * F.col("_length") * number, length)
    impact = F.col("_weight") * F.call_function("div", F.lit(1_000_000_000) * F.col("_times"), 1000 * F.col("_times") + 8 * norm)
    shards = 1 + held.count() // SHARD_POSTINGS
    shard = F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int")
    scored = held.join(sent(weights), ["_term", "_block"]).select(shard.alias("_shard"), "_block", "_row", "_id", "_term", impact.alias("_impact"))
    everywhere = wanted.select("_asked", F.col("_term").alias("_asked_term"), "_asked_times", F.col("_block").alias("_asked_block"),
                               F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_asked_shard"))
    best = scored.where("_impact > 0").groupBy("_shard", "_block").cogroup(everywhere.groupBy("_asked_shard", "_asked_block")).applyInArrow(
        lambda postings, asked: _answers(postings, asked, results), "_asked long, doc_id long, score long")
    order = Window.partitionBy("_asked").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    names = asked.select("_query", number_of.alias("_asked")).distinct()
    return top.join(names, "_asked").select(F.col("_query").alias(query_id), "rank", "doc_id", "score")


def _postings(rows: DataFrame) -> DataFrame:
    """A row for each text and distinct term, and one with term 0 for each text that has any."""
    return rows.select("_row", "_id", "text").mapInArrow(_counted, POSTINGS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    separators, lower = word_character_table(), lower_table()
    for batch in batches:
        for chunk in text_chunks(batch):
            data, offsets = text_bytes(chunk.column("text"))
            starts, ends, first = word_ranges(data, offsets, separators)
            if not len(starts):
                continue
            data = lower[data]
            terms = np.empty(len(starts), np.uint64)
            for i in range(0, len(starts), HASHED):
                a, b = starts[i:i + HASHED], ends[i:i + HASHED]
                terms[i:i + HASHED] = RangeHasher(data[a[0]:b[-1]])(a - a[0], b - a[0])
            length = np.diff(first)
            text = np.repeat(np.arange(len(length)), length)
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])))
            some = np.flatnonzero(length)
            at = np.concatenate([some, text[new]])
            columns = [chunk.column("_row").take(pa.array(at)), chunk.column("_id").take(pa.array(at)), pa.array(length[at]),
                       pa.array(np.concatenate([np.zeros(len(some), np.int64), terms[new].view(np.int64)])),
                       pa.array(np.concatenate([length[some], np.diff(new, append=len(terms))]))]
            yield pa.RecordBatch.from_arrays(columns, names=["_row", "_id", "_length", "_term", "_times"])


class Shard:
    """Posting lists side by side, each in the order of documents, under sparse tables of their largest impacts."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int):
        self.terms, number = np.unique(term, return_inverse=True)
        place = number * np.int64(documents) + document
        order = np.argsort(place)
        self.documents, self.place, self.document, self.impact = documents, place[order], document[order], impact[order]
        longest = int(np.bincount(number).max()) if len(number) else 1
        # Row l names the largest of the 2^l impacts from each place on. A range lies within one list, so lists may share the rows.
        self.largest = [np.arange(len(term), dtype=np.int32)]
        while 2 ** len(self.largest) <= longest:
            below, half = self.largest[-1], 2 ** (len(self.largest) - 1)
            other = np.append(below[half:], np.repeat(below[-1:], min(half, len(below))))[:len(below)]
            self.largest.append(np.where(self.impact[other] > self.impact[below], other, below))
        self.largest = np.array(self.largest)

    def ranges(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the postings with documents from ``low`` to before ``high``: one row a term, one column a range."""
        base = terms[:, None] * np.int64(self.documents)
        return np.searchsorted(self.place, base + low), np.searchsorted(self.place, base + high)

    def bounds(self, first: np.ndarray, last: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range, the sum of its terms' largest impacts and the document that has the largest of all."""
        size = last - first
        level = np.maximum(np.frexp(size.astype(float))[1] - 1, 0)
        some = size > 0
        left = self.largest[level, np.where(some, first, 0)]
        right = self.largest[level, np.where(some, last - (1 << level), 0)]
        top = np.where(self.impact[right] > self.impact[left], right, left)
        impact = np.where(some, self.impact[top] * times[:, None], 0)
        column = np.arange(size.shape[1])
        return impact.sum(axis=0), self.document[top[impact.argmax(axis=0), column]]

    def scores(self, first: np.ndarray, last: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in the given ranges that hold a term, and their scores."""
        size = (last - first).ravel()
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(first.ravel() - ends + size, size)
        found, number = np.unique(self.document[at], return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, number, self.impact[at] * np.repeat(np.repeat(times, first.shape[1]), size))
        return found, total

    def best(self, terms: np.ndarray, times: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of highest score, ties by their order, and these scores."""
        known = np.searchsorted(self.terms, terms)
        held = self.terms[np.minimum(known, len(self.terms) - 1)] == terms
        terms, times = known[held], times[held]
        document, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return document, score
        low, high = np.array([0]), np.array([self.documents])
        bound, middle = self.bounds(*self.ranges(terms, low, high), times)
        while len(low):
            order = np.lexsort((low, -bound))
            low, high, bound, middle = low[order], high[order], bound[order], middle[order]
            taken = slice(0, OPENED)
            small = high[taken] - low[taken] <= LEAF
            # Split at the document of largest impact, which is scored itself; small ranges are scored whole.
            scored_low = np.where(small, low[taken], middle[taken])
            scored_high = np.where(small, high[taken], middle[taken] + 1)
            found, points = self.scores(*self.ranges(terms, scored_low, scored_high), times)
            document, score = np.append(document, found), np.append(score, points)
            keep = np.lexsort((document, -score))[:results]
            document, score = document[keep], score[keep]
            a, b, m = low[taken][~small], high[taken][~small], middle[taken][~small]
            new_low, new_high = np.append(a, m + 1), np.append(m, b)
            some = new_low < new_high
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_middle = self.bounds(*self.ranges(terms, new_low, new_high), times) if len(new_low) else (new_low, new_low)
            low, high = np.append(low[OPENED:], new_low), np.append(high[OPENED:], new_high)
            bound, middle = np.append(bound[OPENED:], new_bound), np.append(middle[OPENED:], new_middle)
            open_ = bound > 0
            if len(document) == results:
                open_ &= (bound > score[-1]) | ((bound == score[-1]) & (low < document[-1]))
            low, high, bound, middle = low[open_], high[open_], bound[open_], middle[open_]
        return document, score


def _answers(postings: pa.Table, asked: pa.Table, results: int) -> pa.Table:
    """Results of one block of queries in one shard."""
    out = [(np.zeros(0, np.int64),) * 2]
    queries, ids = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
    if postings.num_rows and asked.num_rows:
        row = postings.column("_row").to_numpy()
        none = np.iinfo(np.int64).max
        given = postings.column("_id").fill_null(none).to_numpy()
        order = np.lexsort((row, given))
        new = np.append(True, row[order][1:] != row[order][:-1])
        document = np.empty(len(row), np.int64)
        document[order] = np.cumsum(new) - 1
        ids = given[order][new]
        shard = Shard(document, postings.column("_term").to_numpy(), postings.column("_impact").to_numpy(), len(ids))
        query, term, times = (asked.column(c).to_numpy() for c in ("_asked", "_asked_term", "_asked_times"))
        order = np.argsort(query, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(query[order])) + 1):
            out.append(shard.best(term[part], times[part], results))
            queries.append(np.repeat(query[part[0]], len(out[-1][0])))
    found = ids[np.concatenate([d for d, _ in out])]
    return pa.table({"_asked": np.concatenate(queries), "doc_id": pa.array(found, mask=found == np.iinfo(np.int64).max),
                     "score": np.concatenate([s for _, s in out])})
