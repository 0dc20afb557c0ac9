"""Language identification with string kernels.

A text is read in blocks. The blended-spectrum kernel of two blocks is the number of
character n-grams (up to three bytes) present in both, scaled by how many each has. A
Nyström sample of landmark blocks stands in for the full kernel matrix, and one ridge
regression per language, against the rest, is fitted on it. Scoring is a product of the
blocks' n-gram matrix with the landmarks', and another with the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.samples import place
from brewlake.llm.words import lower_table, text_bytes, text_chunks, word_character_table

BLOCK_BYTES = 2048
#: Blocks scored at once, which bounds a task's memory whatever the length and number of texts.
BLOCKS = 512
#: Columns into which n-grams are hashed.
GRAMS = 8192
UNKNOWN = "und"
#: Tasks that share the fit; each returns one small matrix.
TRAINING_TASKS = 12


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # GRAMS x landmarks, each column of length 1
    weights: np.ndarray  # landmarks x languages


def train(documents: DataFrame, usable: Column, landmarks: int = 128, training_rows: int = 20_000,
          ridge: float = 1e-2, rare_rows: int = 200) -> LanguageModel:
    """Learn every value of ``lang`` among the ``usable`` documents with text.

    The fit reads a sample of about ``training_rows`` documents, in which a rare language has
    about ``rare_rows`` or all it has, and keeps ``landmarks`` blocks of them. These bounds hold
    whatever the size of the corpus. Repeated rows count as often as they occur.
    """
    rows = documents.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    # Dealt to a fixed number of tasks, so what they return together is bounded too.
    number = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, total = sorted(number), sum(number.values())
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros((0, 0), np.float32))
    if total > training_rows:
        share = F.create_map(*(F.lit(x) for k, n in number.items() for x in (
            k, max(1, int(1_000_000 * max(training_rows / total, min(1, rare_rows / n)))))))
        rows = rows.where(place("language training") < share[F.col("lang")])
    sample = rows.repartition(TRAINING_TASKS).checkpoint()
    # A block from anywhere in the text.
    start = F.pmod(place("block"), F.greatest(F.length("text") - BLOCK_BYTES + 1, F.lit(1))) + 1
    chosen = sample.select(F.substr("text", start.cast("int"), F.lit(BLOCK_BYTES)).alias("text"), place("landmarks").alias("at"), "doc_id").orderBy(
        "at", "doc_id").limit(landmarks)
    marks = np.vstack([_presence(data, starts) for data, starts, _ in _blocks(pa.array([r.text for r in chosen.collect()], pa.string()))])
    model = LanguageModel(languages, marks.T.copy(), np.zeros((len(marks), 0), np.float32))
    parts = [np.frombuffer(r.sums).reshape(len(marks), -1) for r in
             sample.mapInArrow(lambda batches: _sums(batches, model), "sums binary").toLocalIterator()]
    total = sum(parts)
    kernel, targets = total[:, :len(marks)], total[:, len(marks):]
    among = marks.astype(float) @ marks.T.astype(float)
    scale = np.trace(kernel) / len(marks) / max(np.trace(among) / len(marks), 1e-9)
    fitted = kernel + ridge * scale * among + 1e-6 * scale * np.eye(len(marks))
    model.weights = np.linalg.lstsq(fitted, targets, rcond=None)[0].astype(np.float32)
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    The score, from 0 to 1, is the fitted value of the language, averaged over the text's
    blocks. Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if the model has learned no language.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _identified(batches, model), "doc_id long, lang_pred string, score double"
    )


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A few blocks at a time: bytes in small letters without punctuation, where each block starts (and the end), and its text."""
    data, offsets = text_bytes(texts)
    length = np.diff(offsets)
    count = -(-length // BLOCK_BYTES)
    text = np.repeat(np.arange(len(length)), count)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * BLOCK_BYTES
    bounds = np.append(start, len(data))
    for at in range(0, len(text), BLOCKS):
        some = bounds[at:at + BLOCKS + 1]
        before = min(int(some[0]), 1)  # the first byte may end a letter of two
        part = data[some[0] - before:some[-1]]
        small = np.where(word_character_table()[part], np.uint8(32), lower_table()[part])
        # Capitals of the Latin-1 letters are their second byte less 32.
        small[np.flatnonzero((part[:-1] == 0xC3) & (part[1:] >= 0x80) & (part[1:] <= 0x9E)) + 1] += 32
        yield small[before:], some - some[0], text[at:at + BLOCKS]


def _presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which n-grams each block holds, as rows of length 1."""
    out = np.zeros((len(starts) - 1, GRAMS), np.float32)
    block = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    code = data.astype(np.uint32)
    for n in range(3):
        if n:
            code = code[:-1] * np.uint32(0x01000193) + data[n:]
            whole = block[n:] == block[:-n]
            out[block[n:][whole], (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)] = 1
        else:
            out[block, code * np.uint32(0x9E3779B1) >> np.uint32(32 - 13)] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def _sums(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """This task's share of the kernel matrix times itself, and times the one-versus-rest targets."""
    number = {x: i for i, x in enumerate(model.languages)}
    total = np.zeros((model.landmarks.shape[1], model.landmarks.shape[1] + len(number)))
    for batch in batches:
        for chunk in text_chunks(batch):
            language = np.array([number[x] for x in chunk.column("lang").to_pylist()])
            for data, starts, text in _blocks(chunk.column("text")):
                kernel = _presence(data, starts) @ model.landmarks
                total += kernel.T @ np.hstack([kernel, np.eye(len(number), dtype=np.float32)[language[text]]])
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123)]] = True
    for batch in batches:
        for chunk in text_chunks(batch):
            column = chunk.column("text")
            values, size = np.zeros((len(chunk), len(model.languages))), np.zeros(len(chunk))
            known = np.zeros(len(chunk), bool)
            if model.languages:
                for data, starts, text in _blocks(column):
                    fitted = _presence(data, starts) @ model.landmarks @ model.weights
                    np.add.at(values, text, fitted * np.diff(starts)[:, None])
                    np.add.at(size, text, np.diff(starts))
                    known[text[np.add.reduceat(letters[data], starts[:-1]) > 0]] = True
                values /= np.maximum(size, 1)[:, None]
                for i in np.flatnonzero(~known).tolist():  # letters beyond ASCII, if any
                    known[i] = any(c.isalpha() for c in column[i].as_py() or "")
            best = values.argmax(axis=1) if model.languages else np.zeros(len(chunk), int)
            score = np.where(known, np.clip(values.max(axis=1, initial=0), 0, 1), 0.0)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(names), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])
