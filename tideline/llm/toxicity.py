"""Toxicity scores from a convolutional text classifier, trained on all labelled documents.

A word is the sum of two hashed embeddings, one for the whole word and one
for how it begins, so inflected forms share what is learned. Filters of
several widths run over the words, each keeps its strongest answer in the
document, and a logistic layer turns these into a score. Texts with
different letters get different thresholds, fitted on labelled documents that
training left out; the score is shifted so that every threshold is 0.5.

The labelled documents are dealt out over shards. In each round every shard
takes the shared weights through its own documents, and the mean of what the
shards learned becomes the next round's weights. Only weights and counts reach
the driver, which don't grow with the documents.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import Hasher, lowered, mixed, runs, slices

#: Rows of the embedding table, dimensions of a word, filters of each width.
BUCKETS, DIMENSIONS, FILTERS = 1 << 17, 8, 8
WIDTHS = (1, 2, 3)
#: Bytes by which a word's beginning is known.
BEGINNING = 6
#: Labelled documents in a shard, about.
SHARD = 8000
#: Rows of the embedding table that are merged together.
BLOCK = 1 << 12
#: Most labels that are sent to every executor; more are joined by a shuffle.
BROADCAST = 1_000_000
#: Steps of a logit between which thresholds are told apart.
STEPS = 1000
#: A filter's answer where no window begins.
NOTHING = np.float32(-1e9)
PADDING = max(WIDTHS) - 1
#: Letters that tell languages apart, as second bytes after 0xC3: none, French, German, Spanish.
LETTERS = {1: "èêçàâîôûœù", 2: "äöüß", 3: "ñóíáú"}


class Reader:
    """Turns texts into embedding rows of their words, and finds their letters' group."""

    def __init__(self) -> None:
        self.hasher = Hasher()
        self.letter = np.zeros(256, bool)
        self.letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
        self.group = np.zeros((256, 1 + len(LETTERS)), np.int64)
        for group, letters in LETTERS.items():
            for char in letters:
                code = char.encode()
                if code[0] == 0xC3:
                    self.group[code[1], group] = 1

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a slice of documents: (words, 2) table rows, each document's first word, its letter group.

        Words are runs of letters in lower case; two rows of padding follow each document.
        """
        data = lowered(data)
        accented = np.zeros(len(data), bool)
        accented[1:] = data[:-1] == 0xC3
        data = data + (32 * (accented & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))).astype(np.uint8)
        starts, ends, first = runs(self.letter[data], bounds)
        sums = self.hasher.running(data)
        whole = self.hasher.spans(sums, starts, ends) % np.uint64(BUCKETS - 1) + np.uint64(1)
        begun = mixed(self.hasher.spans(sums, starts, np.minimum(starts + BEGINNING, ends))) % np.uint64(BUCKETS - 1) + np.uint64(1)
        count = np.diff(first)
        rows = np.zeros((len(starts) + PADDING * len(count), 2), np.uint32)
        at = np.arange(len(starts)) + PADDING * np.repeat(np.arange(len(count)), count)
        rows[at, 0], rows[at, 1] = whole, begun
        places = np.flatnonzero(accented)
        doc = np.searchsorted(bounds, places, "right") - 1
        seen = np.stack([np.bincount(doc, self.group[data[places], g], len(count)) for g in range(1 + len(LETTERS))], axis=1)
        return rows, first[:-1] + PADDING * np.arange(len(count)), np.where(seen.max(axis=1) > 0, seen.argmax(axis=1), 0)


@dataclass
class Model:
    """The classifier's weights, and what to add to a document's logit for its letter group."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray = field(default_factory=lambda: np.zeros(1 + len(LETTERS)))

    def strongest(self, vectors: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest answer in each document, and all answers."""
        answers = []
        for width, weights in zip(WIDTHS, self.filters):
            count = len(vectors) - PADDING
            answer = vectors[:count] @ weights[0]
            for k in range(1, width):
                answer += vectors[k:count + k] @ weights[k]
            answers.append(np.concatenate([answer, np.full((PADDING, answer.shape[1]), NOTHING)]))
        return np.concatenate([np.maximum.reduceat(a, starts) for a in answers], axis=1), answers

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        vectors = self.words[rows[:, 0]] + self.words[rows[:, 1]]
        best, _ = self.strongest(vectors, starts)
        return np.maximum(best + self.bias, 0) @ self.out[:-1] + self.out[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def untrained(random: np.random.Generator) -> Model:
    """A classifier with random weights."""
    model = Model(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                  [random.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(len(WIDTHS) * FILTERS, np.float32),
                  np.concatenate([random.normal(0.3, 0.1, len(WIDTHS) * FILTERS), [-1.0]]).astype(np.float32))
    model.words[0] = 0
    return model


def learn(model: Model, squares: list[np.ndarray], touched: np.ndarray, docs: list[np.ndarray], labels: np.ndarray,
          weight: np.ndarray, random: np.random.Generator, batch: int = 32, rate: float = 0.05) -> None:
    """Take the weights through the documents once; ``touched`` marks the embedding rows that change."""
    parts = [model.words, *model.filters, model.bias, model.out]

    def step(i: int, gradient: np.ndarray, at=slice(None)) -> None:
        squares[i][at] += gradient * gradient
        parts[i][at] -= rate * gradient / np.sqrt(squares[i][at])

    order = random.permutation(len(docs))
    for some in np.array_split(order, max(1, len(order) // batch)):
        rows = np.concatenate([docs[i] for i in some])
        starts = np.cumsum([0, *[len(docs[i]) for i in some[:-1]]])
        vectors = model.words[rows[:, 0]] + model.words[rows[:, 1]]
        best, answers = model.strongest(vectors, starts)
        active = np.maximum(best + model.bias, 0)
        keep = random.random(active.shape) > 0.2
        active = active * keep
        wrong = (sigmoid(active @ model.out[:-1] + model.out[-1]) - labels[some]) * weight[some] / len(some)
        back = np.outer(wrong, model.out[:-1]) * (active > 0)
        changed, amounts = [], []
        for f, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
            own = slice(f * FILTERS, (f + 1) * FILTERS)
            doc = np.repeat(np.arange(len(some)), np.diff([*starts, len(rows)]))
            row, unit = np.nonzero((answers[f] == best[:, own][doc]) & (answers[f] > NOTHING))
            _, once = np.unique(doc[row] * FILTERS + unit, return_index=True)
            row, unit = row[once], unit[once]
            amount = back[doc[row], f * FILTERS + unit].astype(np.float32)
            gradient = np.zeros_like(weights)
            for k in range(width):
                changed.append(rows[row + k])
                amounts.append(amount[:, None] * weights[k][:, unit].T)
                np.add.at(gradient[k].T, unit, amount[:, None] * vectors[row + k])
            step(1 + f, gradient)
        changed, amounts = np.concatenate(changed), np.concatenate(amounts)
        at, which = np.unique(changed.ravel(), return_inverse=True)
        gradient = np.zeros((len(at), DIMENSIONS), np.float32)
        np.add.at(gradient, which.ravel(), np.repeat(amounts, 2, axis=0))
        gradient[at == 0] = 0
        step(0, gradient, at)
        touched[at] = True
        step(len(parts) - 2, back.sum(axis=0).astype(np.float32))
        step(len(parts) - 1, np.concatenate([wrong @ active, [wrong.sum()]]).astype(np.float32))


def _word_rows(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w.as_buffer(), np.uint32).reshape(-1, 2) for w in column]


def difference(new: np.ndarray, old: np.ndarray) -> bytes:
    """What turns the 32-bit floats ``old`` into ``new``, compressed without loss.

    Values that changed little agree in their first bits, so like bytes stand together.
    """
    bits = new.view(np.uint32) ^ old.view(np.uint32)
    return pa.compress(bits.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def changed(old: np.ndarray, change: bytes) -> np.ndarray:
    """The floats that ``difference`` was given as ``new``."""
    data = np.frombuffer(pa.decompress(change, old.nbytes, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return (np.ascontiguousarray(data.T).view(np.uint32).reshape(old.shape) ^ old.view(np.uint32)).view(np.float32)


def _round(rows: DataFrame, model: Model, squares: list[np.ndarray], weights: tuple[float, float], seed: int) -> None:
    """Let every shard of ``rows`` learn from the shared weights, then set these to the shards' mean.

    An embedding row becomes the mean over the shards that changed it.
    """
    held = rows.sparkSession.sparkContext.broadcast((model, squares))

    def shared(at: np.ndarray) -> np.ndarray:
        model, squares = held.value
        return np.hstack([model.words[at], squares[0][at]])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        random, touched = np.random.default_rng([seed, number]), np.zeros(BUCKETS, bool)
        own, own_squares = copy.deepcopy(held.value)
        seen = 0
        for batch in batches:
            labels = batch.column(1).to_numpy().astype(np.float64)
            if len(labels):
                learn(own, own_squares, touched, _word_rows(batch.column(3)), labels, np.where(labels == 1, *weights), random)
                seen += len(labels)
        if not seen:
            return
        small = [*own.filters, own.bias, own.out, *own_squares[1:]]
        found = [(-1, b"", np.concatenate([x.ravel() for x in small]).astype(np.float32).tobytes())]
        for block in range(BUCKETS // BLOCK):
            at = block * BLOCK + np.flatnonzero(touched[block * BLOCK:(block + 1) * BLOCK])
            if len(at):
                found.append((block, at.astype(np.uint32).tobytes(),
                              difference(np.hstack([own.words[at], own_squares[0][at]]), shared(at))))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([f[0] for f in found], pa.int32()), "shard": pa.array([number] * len(found), pa.int32()),
            "at": pa.array([f[1] for f in found], pa.binary()), "weights": pa.array([f[2] for f in found], pa.binary())})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        parts, block = parts.sort_values("shard"), int(parts["block"].iloc[0])
        if block < 0:
            mean = np.mean([np.frombuffer(w, np.float32) for w in parts["weights"]], axis=0, dtype=np.float64)
            return pd.DataFrame({"block": [block], "at": [b""], "weights": [mean.astype(np.float32).tobytes()]})
        total, count = np.zeros((BLOCK, 2 * DIMENSIONS)), np.zeros(BLOCK)
        for at, values in zip(parts["at"], parts["weights"]):
            at = np.frombuffer(at, np.uint32)
            total[at - block * BLOCK] += changed(shared(at), values)
            count[at - block * BLOCK] += 1
        at = np.flatnonzero(count)
        return pd.DataFrame({"block": [block], "at": [(at + block * BLOCK).astype(np.uint32).tobytes()],
                             "weights": [(total[at] / count[at, None]).astype(np.float32).tobytes()]})

    learned = rows.mapInArrow(shard, "block int, shard int, at binary, weights binary")
    for block, at, values in learned.groupBy("block").applyInPandas(merge, "block int, at binary, weights binary").collect():
        values = np.frombuffer(values, np.float32)
        if block < 0:
            small = [*model.filters, model.bias, model.out, *squares[1:]]
            for part, new in zip(small, np.split(values, np.cumsum([x.size for x in small])[:-1])):
                part[...] = new.reshape(part.shape)
        else:
            at, values = np.frombuffer(at, np.uint32), values.reshape(-1, 2 * DIMENSIONS)
            model.words[at], squares[0][at] = values[:, :DIMENSIONS], values[:, DIMENSIONS:]
    held.destroy()


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that best separates two labels, both counting equally; the middle of the best range.

    ``clean`` and ``toxic`` count the documents at each of the ascending ``logits``.
    """
    if not clean.sum() or not toxic.sum():
        return 0.0
    caught = 1 - np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    spared = np.concatenate([[0], np.cumsum(clean)]) / clean.sum()
    best = np.flatnonzero(caught + 2 * spared >= (caught + 2 * spared).max() - 1e-9)
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def _set_thresholds(rows: DataFrame, model: Model) -> None:
    """Shift the scores so that 0.5 separates the labels of ``rows`` best, for each letter group with enough of them."""
    held = rows.sparkSession.sparkContext.broadcast(model)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.logits(w, np.zeros(1, np.int64))[0] for w in _word_rows(batch.column(3))]
            steps = np.round(np.clip(np.array(found, np.float64), -30, 30) * STEPS)
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1), pa.array(steps.astype(np.int32))], ["letters", "label", "step"])

    counts = (rows.mapInArrow(logits, "letters int, label int, step int").groupBy("letters", "step")
              .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).orderBy("step", "letters").collect())
    held.destroy()
    letters, step, clean, toxic = np.array(counts, np.float64).reshape(-1, 4).T
    model.shift = np.full(1 + len(LETTERS), -_threshold(step / STEPS, clean, toxic))
    for group in range(1 + len(LETTERS)):
        own = letters == group
        if clean[own].sum() + toxic[own].sum() >= 30 and min(clean[own].sum(), toxic[own].sum()) >= 5:
            model.shift[group] = -_threshold(step[own] / STEPS, clean[own], toxic[own])


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label_col: str = "toxic",
        rounds: int = 12, seed: int = 7) -> Model:
    """Train on every document that ``labels`` knows by doc_id; a fifth of them only sets the thresholds.

    ``usable`` narrows the labelled rows. Rows with a null label or id take no
    part. With fewer than two labels among the documents the model scores
    every text with the share of label 1 (0 if there are no documents).
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    known = (known.where(usable) if usable is not None else known).groupBy("doc_id").agg(F.max("label").alias("label"))
    count = known.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for row, data, bounds in slices(batch.column(2)):
                rows, starts, groups = reader.read(data, bounds)
                size = len(groups)
                parts = [x.astype(np.uint32).tobytes() for x in np.split(rows, starts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, size), "label": batch.column(1).slice(row, size),
                    "letters": pa.array(groups, pa.int32()), "words": pa.array(parts, pa.binary())})

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("label", T.IntegerType()),
                           T.StructField("letters", T.IntegerType()), T.StructField("words", T.BinaryType())])
    found = docs.select("doc_id", "text").join(F.broadcast(known) if count <= BROADCAST else known, "doc_id")
    # Texts are dealt out, not their words' rows, which are larger and don't compress.
    rows = (found.select("doc_id", "label", "text").repartition(max(1, round(count / SHARD)), "doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(read, schema).persist(StorageLevel.DISK_ONLY))
    random = np.random.default_rng(seed)
    model = untrained(random)
    for_threshold = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5)) == 0
    clean, toxic = rows.where(~for_threshold).agg(
        *[F.coalesce(F.sum((F.col("label") == x).cast("long")), F.lit(0)) for x in (0, 1)]).first()
    if clean and toxic:
        squares = [np.full(p.shape, 1e-3, np.float32) for p in (model.words, *model.filters, model.bias, model.out)]
        weights = (0.5 * (clean + toxic) / toxic, 0.5 * (clean + toxic) / clean)
        for i in range(rounds):
            _round(rows.where(~for_threshold), model, squares, weights, seed + i)
        _set_thresholds(rows.where(for_threshold), model)
    else:
        model.out[:] = 0
        model.out[-1] = 6 * (2 * toxic / (clean + toxic) - 1) if clean or toxic else -6
    rows.unpersist()
    return model


def score(docs: DataFrame, model: Model, output: str = "toxicity") -> DataFrame:
    """The rows of ``docs`` with a score from 0 to 1 in ``output``; 0.5 and more means toxic.

    Only the column ``text`` counts; a null or empty text gets the score of a text
    without words. A column already named ``output`` is replaced.
    """
    docs = docs.drop(output)
    held = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, model = Reader(), held.value
        for batch in batches:
            logits = [np.zeros(0)]
            for _, data, bounds in slices(batch.column(place)):
                rows, starts, groups = reader.read(data, bounds)
                logits.append(model.logits(rows, starts) + model.shift[groups])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sigmoid(np.concatenate(logits)).astype(np.float64))],
                                             [*batch.schema.names, output])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())]))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was kept from training, its score and the decision."""
    scores = score(docs.select("doc_id", "text"), fit(docs, labels, ~held_out()), "score")
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
