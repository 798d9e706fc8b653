"""A quality classifier on word vectors, calibrated to probabilities.

Word vectors come from random indexing: every word has a fixed sparse vector
of a few ones and minus ones, and a word's own vector is the sum of those of
the words beside it, over all documents.  Words share a bounded number of rows
by their hash, so the vectors are a table of fixed size.  A text is described
by the mean and the spread of its words' vectors; a network of two layers maps
that to a score, whose steepness is set on labelled rows it didn't learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = 1 << 16  # of the table of word vectors
WIDTH = 32
WINDOW = 2  # words on each side that count as beside a word
LONG = 32  # characters; what is longer isn't one word: text without spaces, a path, a key
_PIECES = re.compile(r"[^\W\d_]{1,4}|[\d_]+|[^\w]+")
_AT_ONCE = 1_000_000  # words whose neighbours are summed together


class WordRows(dict):
    """The row of each word, computed when first seen; forgets all when it holds ``limit``.

    Words of letters are themselves in lower case.  Others are known by their
    form: capitals, small letters, digits and each sign, repeats left out.
    """

    limit = 300_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        core = word.rstrip(".,")
        if core.isalpha() and (core[1:].islower() or len(core) == 1):
            form = core.lower()
        else:
            form = re.sub(r"(.)\1+", r"\1", "".join(
                "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in core))
        row = self[word] = xxhash.xxh64_intdigest(form) % ROWS
        return row


def words_of(text: str | None) -> list[str]:
    """The words between white space; in place of a long one its pieces: four letters, or a run of digits or of signs."""
    words = (text or "").split()
    if max(map(len, words), default=0) > LONG:
        words = [piece for word in words for piece in (_PIECES.findall(word) if len(word) > LONG else (word,))]
    return words


def _rows_of(text: str | None, known: WordRows) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each row's fixed vector is not zero, and the signs there (two places per row).

    One more row, all zero, stands for the gap between two texts.
    """
    random = np.random.default_rng(0)
    places, signs = random.integers(0, WIDTH, (ROWS + 1, 2)), random.choice([-1.0, 1.0], (ROWS + 1, 2))
    signs[ROWS] = 0
    return places, signs


def _neighbour_sums(rows: np.ndarray, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each row, flattened, the sum of the fixed vectors beside its words."""
    total = np.zeros((ROWS + 1) * WIDTH)
    for away in range(1, WINDOW + 1):
        for word, beside in ((rows[away:], rows[:-away]), (rows[:-away], rows[away:])):
            for k in range(places.shape[1]):
                total += np.bincount(word * WIDTH + places[beside, k], signs[beside, k], len(total))
    return total


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The ROWS x WIDTH table of word vectors, each of length 1, from all rows of ``docs``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index, gap = WordRows(), index_vectors(), np.full(WINDOW, ROWS)
        total, held, waiting = np.zeros((ROWS + 1) * WIDTH), [], 0
        for text in chain.from_iterable(batch.column("text") for batch in batches):
            held += [_rows_of(text.as_py(), known), gap]
            waiting += len(held[-2])
            if waiting > _AT_ONCE:
                total += _neighbour_sums(np.concatenate(held), *index)
                held, waiting = [], 0
        if held:
            total += _neighbour_sums(np.concatenate(held), *index)
        table = total.reshape(-1, WIDTH)[:ROWS].astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_pydict({"row": pa.array(used, pa.int32())} | {
            f"v{i}": pa.array(table[used, i]) for i in range(WIDTH)})

    names = [f"v{i}" for i in range(WIDTH)]
    summed = (docs.select("text").mapInArrow(sums, "row int, " + ", ".join(f"{n} bigint" for n in names))
              .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())  # ROWS rows at most
    table = np.zeros((ROWS, WIDTH))
    table[summed["row"]] = summed[names]
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(length == 0, 1, length)).astype(np.float32)


def pool(text: str | None, vectors: np.ndarray, known: WordRows) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, and the logarithm of their number; 0 without words."""
    rows = _rows_of(text, known)
    if not len(rows):
        return np.zeros(2 * WIDTH + 1, np.float32)
    counts = np.bincount(rows)
    used = np.flatnonzero(counts)
    weights = (counts[used] / len(rows)).astype(np.float32)
    held = vectors[used]
    mean = weights @ held
    spread = np.sqrt(np.maximum(weights @ (held * held) - mean * mean, 0))
    return np.concatenate([mean, spread, [np.log1p(len(rows))]]).astype(np.float32)


@dataclass
class Network:
    """Two layers over standardized inputs; ``temperature`` divides the result before it becomes a probability."""
    center: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.maximum((inputs - self.center) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))


def train(inputs: np.ndarray, good: np.ndarray, hidden: int = 32, passes: int = 30, rate: float = 0.003,
          decay: float = 1e-4) -> Network:
    """A network trained with Adam on four fifths of the rows; the rest set its temperature."""
    random = np.random.default_rng(0)
    calibrating = np.arange(len(good)) % 5 == 0
    x, y = inputs[~calibrating].astype(float), good[~calibrating].astype(float)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - center) / scale
    weights = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = random.permutation(len(y))
        for at in range(0, len(order), 128):
            some, step = order[at:at + 128], step + 1
            before = x[some] @ weights[0] + weights[1]
            active = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -50, 50))) - y[some]) / len(some)
            back = np.outer(error, weights[2]) * (before > 0)
            slopes = [x[some].T @ back + decay * weights[0], back.sum(axis=0),
                      active.T @ error + decay * weights[2], np.array([error.sum()])]
            for w, m, s, slope in zip(weights, means, squares, slopes):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    network = Network(center, scale, *weights)
    logits, truth = network.logits(inputs[calibrating].astype(float)), good[calibrating]

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(truth, -logits, logits) / temperature).mean())

    network.temperature = min(np.geomspace(0.25, 16, 61), key=loss)
    return network


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out and score (probability of label 1) of every row of ``docs`` (doc_id, text).

    The network learns from at most about ``max_rows`` labelled documents
    that are not held out, picked by a hash of doc_id; word vectors come from
    all documents.  ``labels`` has doc_id and quality; null ids and qualities
    are ignored, and of several labels the lowest counts.  Empty and null
    texts get a score like others.  With labels of one kind, or none, every
    score is the share of label 1, or 0.5.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(word_vectors(docs))  # ROWS x WIDTH numbers

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        known = WordRows()
        return pa.array([pool(t.as_py(), shared.value, known) for t in texts], pa.list_(pa.float32()))

    judged = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, max_rows / max(1, judged.count()))
    picked = judged.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    rows = (docs.select("doc_id", "text").join(picked, "doc_id")
            .select("doc_id", "quality", pooled("text").alias("inputs"))).toPandas()
    rows = rows.assign(key=rows["inputs"].map(str)).sort_values(["doc_id", "key"])  # one order, so one network
    good = rows["quality"].to_numpy() == 1
    network = train(np.array(rows["inputs"].tolist()), good) if 10 <= len(good) and 0 < good.sum() < len(good) else None
    share_good = float(good.mean()) if len(good) else 0.5

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if network is None:
            return pa.array([share_good] * len(texts), pa.float64())
        known = WordRows()
        inputs = np.array([pool(t.as_py(), shared.value, known) for t in texts], float).reshape(-1, 2 * WIDTH + 1)
        return pa.array(network.probabilities(inputs))

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per document its quality score and whether that reaches ``threshold``."""
    scores = quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
