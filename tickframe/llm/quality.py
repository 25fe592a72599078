"""Quality classifier: a factorisation machine over words, text structure and metadata.

Each document is a short list of active features: its distinct words (hashed), the step
that each structure statistic falls on (share of capitals, of symbols, of repeated words
...) and the order of magnitude of its numeric metadata.  Every feature has a weight and a
short vector; two features that occur together add the product of their vectors.  The sum
over all pairs equals half the difference between the squared sum of the vectors and the
sum of their squares, so a score takes time in proportion to the number of features.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.labelled import fitting_rows, flat_lists
from tickframe.sources.tables import read_table

WORD_SLOTS = 1 << 16
STEPS = 20
METADATA = ("n_chars",)
_WORD = re.compile(r"\w+")
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_PLAIN = _UPPER + bytes(range(97, 123)) + bytes(range(48, 58)) + _SPACE + b".,;:'\"-?()"


def _structure(text: str, words: list[str]) -> list[float]:
    """Shares between 0 and 1 that describe how a text is built, whatever its words."""
    ascii_only = text.encode("ascii", "ignore")
    letters = max(1, len(ascii_only))
    tokens = text.split()
    lines = text.split("\n")
    n = max(1, len(words))
    triples = list(zip(words, words[1:], words[2:]))
    return [
        1 - len(ascii_only.translate(None, _UPPER)) / letters,
        len(ascii_only.translate(None, _PLAIN)) / letters,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isdigit, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        len(set(triples)) / max(1, len(triples)),
        len(set(lines)) / len(lines),
        len(words) / max(1, len(tokens)) / 2,
        min(1.0, sum(map(len, words)) / n / 20),
        min(1.0, np.log2(1 + len(words)) / 20),
    ]


_SHARES = len(_structure("", []))


def active_features(text: str | None, metadata: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; a null text counts as empty.

    Words share one unit of length, so that long texts don't outweigh their structure.
    """
    text = text or ""
    words = _WORD.findall(text)
    slots = {zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS for w in set(map(str.lower, words))}
    shape = [WORD_SLOTS + i * (STEPS + 1) + int(min(1.0, x) * STEPS) for i, x in enumerate(_structure(text, words))]
    first = WORD_SLOTS + _SHARES * (STEPS + 1)
    known = [first + i * 66 + (65 if x is None or x != x else min(64, int(abs(x)).bit_length()))
             for i, x in enumerate(metadata)]
    numbers = np.array([*sorted(slots), *shape, *known], np.int32)
    values = np.ones(len(numbers), np.float32)
    values[:len(slots)] = 1 / np.sqrt(max(1, len(slots)))
    return numbers, values


@dataclass
class FactorisationMachine:
    """``bias`` + weights + half of (squared sum of vectors - sum of squared vectors)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Raw scores of documents whose features lie end to end, each from its start on."""
        return self._parts(numbers, values, starts)[0]

    def _parts(self, numbers, values, starts):
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled * scaled).sum(1), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * ((sums * sums).sum(1) - squares), scaled, sums

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
            factors: int = 8, passes: int = 8, batch: int = 256, rate: float = 0.02,
            decay: float = 1e-4, seed: int = 5) -> FactorisationMachine:
        """Logistic loss, mini-batches with Adam steps.  One label or none gives a constant."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        rng = np.random.default_rng(seed)
        model = cls(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                    rng.normal(0, 0.05, (size, factors)).astype(np.float32))
        if labels.min(initial=1) >= labels.max(initial=0):
            model.vectors[:] = 0
            return model
        mean, square, step = np.zeros((size, factors + 1), np.float32), np.zeros((size, factors + 1), np.float32), 0
        for _ in range(passes):
            order = rng.permutation(len(documents))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                lengths = np.array([len(documents[i][0]) for i in chosen])
                starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
                numbers = np.concatenate([documents[i][0] for i in chosen])
                values = np.concatenate([documents[i][1] for i in chosen])
                margins, scaled, sums = model._parts(numbers, values, starts)
                off = np.repeat((1 / (1 + np.exp(-margins)) - labels[chosen]) / len(chosen), lengths) * values
                slopes = np.column_stack([off, off[:, None] * (np.repeat(sums, lengths, 0) - scaled)])
                gradient = np.column_stack([np.bincount(numbers, slopes[:, f], size) for f in range(factors + 1)])
                gradient += decay * np.column_stack([model.weights, model.vectors])
                step += 1
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
                model.weights -= change[:, 0]
                model.vectors -= change[:, 1:]
        return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the ids that no fit sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                metadata: tuple[str, ...] = METADATA, fit_rows: int = 12_000) -> FactorisationMachine:
    """Fit on about ``fit_rows`` labelled documents outside the held-out third."""
    @F.pandas_udf("struct<numbers:array<int>,values:array<float>>")
    def features(text: pd.Series, *known: pd.Series) -> pd.DataFrame:
        rows = [active_features(t, m) for t, *m in zip(text, *known)]
        return pd.DataFrame({"numbers": [a for a, _ in rows], "values": [b for _, b in rows]})

    sample = fitting_rows(docs.select("doc_id", "text", *metadata), labels.filter(~held_out()), label, fit_rows)
    rows = sample.select("_label", features("text", *metadata).alias("f")).select("_label", "f.*").toArrow()
    (numbers, lengths), (values, _) = flat_lists(rows["numbers"]), flat_lists(rows["values"])
    cuts = np.cumsum(lengths)[:-1]
    documents = list(zip(np.split(numbers, cuts), np.split(values, cuts))) if len(lengths) else []
    size = WORD_SLOTS + _SHARES * (STEPS + 1) + 66 * len(metadata)
    return FactorisationMachine.fit(documents, rows["_label"].to_numpy().astype(np.float32), size)


def quality_score(spark: SparkSession, model: FactorisationMachine, metadata: tuple[str, ...] = METADATA) -> Column:
    """Probability that a document is good, as a column over ``text`` and the metadata."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, *known: pd.Series) -> pd.Series:
        if not len(text):
            return pd.Series([], dtype="float64")
        rows = [active_features(t, m) for t, *m in zip(text, *known)]
        starts = np.concatenate(([0], np.cumsum([len(a) for a, _ in rows])[:-1]))
        margins = shared.value.margins(np.concatenate([a for a, _ in rows]), np.concatenate([b for _, b in rows]), starts)
        return pd.Series(1 / (1 + np.exp(-margins.astype(np.float64))))

    return score("text", *metadata)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Words, structure and length decide; language, source and id don't.  Null and empty
    texts are scored by their structure like any other.
    """
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    return docs.filter(quality_score(docs.sparkSession, fit_quality(docs, labels)) >= 0.5)
