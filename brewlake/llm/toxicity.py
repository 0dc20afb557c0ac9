"""Toxicity scores from gradient-boosted trees over a few dense text features.

The lexicon isn't given but learned: word beginnings that stand in labelled toxic
documents far more often than chance allows, in any language. Trees then weigh how
dense such words are, how near they stand to the second person, and how the text
uses capitals, punctuation and disguised spellings. Isotonic regression turns the
trees' output into a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from brewlake.llm.samples import about, place
from brewlake.llm.words import RangeHasher, lower_table, text_bytes, text_chunks, word_character_table, word_ranges

FEATURES = ("lexicon_density", "lexicon_hits", "distinct_hits", "second_person_near", "capitals", "exclamations",
            "punctuation", "obfuscated")
#: Lengths in bytes of the word beginnings that may enter the lexicon; 0 stands for the whole word.
STEMS = (4, 5, 6, 7, 0)
#: Evidence, in nats, that a beginning stands in toxic documents more often than by chance.
EVIDENCE = 14.0
LEXICON_SIZE = 20_000
#: Words between a lexicon word and a second-person word that count as near.
NEAR_WORDS = 5
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes"
#: Digits and signs written for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def train(documents: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``), a sample of about ``training_rows`` of them.

    Half of the sample gives the lexicon, a third the trees, the rest the calibration,
    so no part is judged on rows that an earlier part has learned by heart. Labels that
    are null, contradict each other or have no document are left out. Without both
    kinds of document in each part, every score is the share of toxic labels.
    """
    clear = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").drop("_most")
    # A bounded sample of two numbers a row, so every task can hold it.
    sample = F.broadcast(about(clear, training_rows, "toxicity training"))
    part = F.when(place("part") < 500_000, 0).when(place("part") < 830_000, 1).otherwise(2)
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select(
        "text", F.col("toxic").cast("double").alias("label"), part.alias("part")).dropDuplicates(["text", "label"]).checkpoint()
    sizes = {(r.part, r.label): r.n for r in rows.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    base_rate = sum(n for (_, label), n in sizes.items() if label) / total if total else 0.0
    if len(sizes) < 6:
        return ToxicityModel(np.zeros(0, np.uint64), None, None, base_rate)
    lexicon = _lexicon(rows.where("part = 0"), sizes[0, 0.0], sizes[0, 1.0])
    ready = _with_features(rows.where("part > 0"), lexicon).select("part", "label", "_features").coalesce(4).checkpoint()
    trees = GBTClassifier(
        maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=20, seed=1, featuresCol="_features").fit(ready.where("part = 1"))
    raw = trees.transform(ready.where("part = 2")).select("label", vector_to_array("probability")[1].alias("_raw"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, base_rate)


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each whole text's score, from 0 to 1, as ``column``, in place of one of that name.

    A null text is scored like an empty one.
    """
    kept = [c for c in documents.columns if c != column]
    if model.trees is None:
        return documents.select(*kept, F.lit(float(model.base_rate)).alias(column))
    # Under one name, columns of any name can pass by the model's own.
    packed = documents.select("text", F.struct(*kept).alias("_row"))
    featured = _with_features(packed, model.lexicon).select("_row", "_features")
    raw = model.trees.transform(featured).select("_row", vector_to_array("probability")[1].alias("_raw"))
    scored = model.calibration.transform(raw)
    return scored.select("_row.*", F.col(model.calibration.getPredictionCol()).alias(column))


def _with_features(rows: DataFrame, lexicon: np.ndarray) -> DataFrame:
    schema = StructType([*rows.schema.fields, *(StructField(f"_{f}", DoubleType()) for f in FEATURES)])
    featured = rows.mapInArrow(lambda batches: _featured(batches, lexicon), schema)
    return VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features").transform(featured)


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, RangeHasher]:
    """Bytes as they stand, text offsets, words, and a hasher that sees through capitals and disguises."""
    data, offsets = text_bytes(texts)
    plain, separators = lower_table().copy(), word_character_table().copy()
    for sign, letter in DISGUISES.items():
        plain[ord(sign)] = ord(letter)
    separators[[ord("@"), ord("$")]] = False
    starts, ends, first_word = word_ranges(data, offsets, separators)
    return data, offsets, starts, ends, first_word, RangeHasher(plain[data])


def _stems(starts: np.ndarray, ends: np.ndarray, hasher: RangeHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of ``STEMS``, the words that are longer and the hashes of their beginnings."""
    size = ends - starts
    for length in STEMS:
        long = np.flatnonzero(size > length if length else size > 2)
        yield long, hasher(starts[long], starts[long] + length if length else ends[long])


def _lexicon(rows: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """Hashes of the word beginnings that mark toxic documents.

    The evidence is the number of documents with the beginning times the divergence of
    their toxic share from the usual one: the logarithm of how unlikely chance makes it.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                label = chunk.column("label").to_numpy()
                _, _, starts, ends, first_word, hasher = _read(chunk.column("text"))
                doc = np.repeat(np.arange(len(chunk)), np.diff(first_word))
                found = [np.stack([hashes, doc[long].astype(np.uint64)]) for long, hashes in _stems(starts, ends, hasher)]
                stem, own = np.concatenate(found, axis=1)
                order = np.lexsort((own, stem))
                stem, own = stem[order], own[order]
                new = np.append(True, (stem[1:] != stem[:-1]) | (own[1:] != own[:-1]))[:len(stem)]
                stem, toxic_doc = stem[new], label[own[new].astype(np.int64)]
                head = np.flatnonzero(np.append(True, stem[1:] != stem[:-1])[:len(stem)])
                if len(head):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(stem[head].view(np.int64)), pa.array(np.add.reduceat(toxic_doc, head)),
                        pa.array(np.diff(np.append(head, len(stem))).astype(float)),
                    ], names=["stem", "toxic", "documents"])

    usual = toxic / (toxic + clean)
    share = F.col("toxic") / F.col("documents")
    evidence = F.col("toxic") * F.log(share / usual) + F.when(share < 1, (F.col("documents") - F.col("toxic")) * F.log(
        (1 - share) / (1 - usual))).otherwise(0)
    marks = (
        rows.select("label", "text").mapInArrow(counted, "stem long, toxic double, documents double")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        .where((F.col("toxic") > 2) & (share > 0.9)).withColumn("evidence", evidence).where(F.col("evidence") > EVIDENCE)
        .orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE)
    )
    return np.sort(np.array([r.stem for r in marks.select("stem").collect()], np.int64).view(np.uint64))


def _featured(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray) -> Iterator[pa.RecordBatch]:
    you = RangeHasher(np.frombuffer(SECOND_PERSON.encode(), np.uint8))
    starts, ends, _ = word_ranges(np.frombuffer(SECOND_PERSON.encode(), np.uint8), np.array([0, len(SECOND_PERSON.encode())]),
                                  word_character_table())
    second = np.sort(you(starts, ends))
    tables = []
    for values in (lexicon, second):
        table = np.zeros(1 << 20, bool)
        table[values >> np.uint64(44)] = True
        tables.append((table, values))
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    capital, mark = np.zeros(256, bool), np.zeros(256, bool)
    capital[65:91] = True
    mark[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

    def among(hashes: np.ndarray, which: int) -> np.ndarray:
        """Places of the hashes that are in the lexicon (0) or among the second-person words (1)."""
        table, values = tables[which]
        some = np.flatnonzero(table[hashes >> np.uint64(44)])
        return some[np.isin(hashes[some], values)]

    for batch in batches:
        for chunk in text_chunks(batch):
            data, offsets, starts, ends, first_word, hasher = _read(chunk.column("text"))
            words, size = np.maximum(np.diff(first_word), 1), np.maximum(np.diff(offsets), 1)
            doc_of = lambda places: np.searchsorted(first_word, places, side="right") - 1
            hit, kinds = np.zeros(len(starts), bool), []
            for long, hashes in _stems(starts, ends, hasher):
                places = among(hashes, 0)
                first = places[~hit[long[places]]]
                hit[long[places]] = True
                kinds.append(np.stack([doc_of(long[first]).astype(np.uint64), hashes[first]]))
            hits = np.flatnonzero(hit)
            number = np.bincount(doc_of(hits), minlength=len(words))
            distinct = np.bincount(np.unique(np.concatenate(kinds, axis=1), axis=1)[0].astype(np.int64), minlength=len(words))
            persons = among(hasher(starts, ends), 1)
            at = np.searchsorted(persons, hits)
            ends_of = np.concatenate([[-10 ** 9], persons, [10 ** 9 + len(starts)]])
            near = hits[np.minimum(hits - ends_of[at], ends_of[at + 1] - hits) <= NEAR_WORDS]
            per_byte = lambda table: _totals(table[data], offsets)
            inner = np.zeros(len(data), bool)
            if len(data) > 2:
                middle = ~letter[data[1:-1]] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
                inner[1:-1] = middle & letter[data[:-2]] & letter[data[2:]]
            features = [
                1000 * number / words, number, distinct, np.bincount(doc_of(near), minlength=len(words)) / words * 1000,
                per_byte(capital) / size, per_byte(np.arange(256) == 33) / size, per_byte(mark) / size,
                _totals(inner, offsets) / words,
            ]
            yield pa.RecordBatch.from_arrays([*chunk.columns, *(pa.array(f.astype(float)) for f in features)],
                                             names=[*chunk.schema.names, *(f"_{f}" for f in FEATURES)])


def _totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
