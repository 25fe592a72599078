"""Toxicity: cumulative-link regression from the words of a text to ordered severity grades.

One set of word weights gives each text a position on a line; ordered thresholds cut the
line into grades.  The expected severity is the sum of the chances of lying above each
threshold.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.labelled import fitting_rows, flat_lists
from tickframe.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")


def word_ids(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct words in lower case, ascending; none for a null text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in words], np.uint32).view(np.int32))


class UsedWords(NamedTuple):
    """Which texts use which words: ``ids`` ascending, and a text and word number per use."""

    ids: np.ndarray
    texts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray, lengths: np.ndarray, least: int = 5) -> UsedWords:
        """Words that at least ``least`` texts use, from the word ids of all texts end to end.  Most others go by a rough count, before the costly sort."""
        rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        slots = flat.view(np.uint32) >> 10
        usual = np.bincount(slots, minlength=1)[slots] >= least
        ids, at, seen = np.unique(flat[usual], return_inverse=True, return_counts=True)
        place = np.where(seen >= least, np.cumsum(seen >= least) - 1, -1)[at]
        return cls(ids[seen >= least], rows[usual][place >= 0], place[place >= 0])


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """``ids`` (ascending) and ``weights`` of the words that count; ascending ``thresholds``."""

    ids: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def position(self, words: np.ndarray) -> float:
        if not len(self.ids) or not len(words):
            return 0.0
        at = np.minimum(np.searchsorted(self.ids, words), len(self.ids) - 1)
        return float(self.weights[at[self.ids[at] == words]].sum())

    def chances_above(self, positions: np.ndarray) -> np.ndarray:
        """Per text and threshold, the chance that its grade lies above the threshold."""
        return _chance(positions[:, None] - self.thresholds)

    @classmethod
    def fit(cls, used: UsedWords, grades: np.ndarray, steps: int = 300, rate: float = 0.1,
            sparsity: float = 2e-4, evidence: float = 5.0) -> SeverityModel:
        """Maximum likelihood with an L1 penalty, over words whose use differs by grade.

        A word takes part if its share of graded texts is ``evidence`` standard errors
        from what chance would give; on words that pass, the penalty removes the idle ones.
        """
        top = int(grades.max(initial=0))
        if not top:
            return cls(np.array([], np.int32), np.array([]), np.array([10.0]))
        size, share = len(used.ids), (grades > 0).mean()
        seen, marked = np.bincount(used.words, minlength=size), np.bincount(used.words, grades[used.texts] > 0, size)
        chosen = np.abs(marked - seen * share) >= evidence * np.sqrt(seen * share * (1 - share) + 1e-9)
        keep = chosen[used.words]
        columns, rows, ids = (np.cumsum(chosen) - 1)[used.words[keep]], used.texts[keep], used.ids[chosen]
        above = np.array([(grades >= k).mean() for k in range(1, top + 1)])
        above = np.clip(np.minimum.accumulate(above), 1e-4, 1 - 1e-4)
        parameters = np.concatenate([np.zeros(len(ids)), np.log((1 - above) / above)])
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, steps + 1):
            weights, cuts = parameters[:len(ids)], parameters[len(ids):]
            positions = np.bincount(rows, weights[columns], len(grades))
            bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
            lower, upper = _chance(bounds[grades] - positions), _chance(bounds[grades + 1] - positions)
            lower, upper = np.where(grades == 0, 0, lower), np.where(grades == top, 1, upper)
            within = np.maximum(upper - lower, 1e-9)
            slope = np.bincount(columns, (upper + lower - 1)[rows], len(ids))
            cut_slope = (np.bincount(grades, -upper * (1 - upper) / within, top + 1)[:top]
                         + np.bincount(grades, lower * (1 - lower) / within, top + 1)[1:])
            gradient = np.concatenate([-slope, cut_slope]) / len(grades)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            parameters = parameters - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            shrunk = parameters[:len(ids)]
            parameters[:len(ids)] = np.sign(shrunk) * np.maximum(0, np.abs(shrunk) - rate * sparsity)
            parameters[len(ids):] = np.sort(parameters[len(ids):])
        used = parameters[:len(ids)] != 0
        return cls(ids[used], parameters[:len(ids)][used], parameters[len(ids):])


def severity_grades(used: UsedWords, toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades 0 to ``grades`` from plain toxic marks.

    Clean texts have grade 0.  Toxic texts are graded by how many different words they use
    that toxic texts use at least ten times as often as clean ones, cut into equal parts.
    """
    if not toxic.any():
        return np.zeros(len(toxic), np.int64)
    size = len(used.ids)
    bad, clean = (np.bincount(used.words, marks[used.texts], size) for marks in (toxic, 1 - toxic))
    abusive = (bad >= 5) & ((bad / toxic.sum()) >= 10 * (clean + 1) / max(1, (1 - toxic).sum()))
    number = np.bincount(used.texts, abusive[used.words], len(toxic))
    cuts = np.quantile(number[toxic > 0], np.arange(1, grades) / grades)
    return np.where(toxic > 0, 1 + np.searchsorted(np.unique(cuts), number, "left"), 0).astype(np.int64)


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", graded: bool = False,
                 fit_rows: int = 20_000) -> SeverityModel:
    """Fit on about ``fit_rows`` labelled documents; ``graded`` labels are grades already."""
    @F.pandas_udf("array<int>")
    def words(text: pd.Series) -> pd.Series:
        return pd.Series([word_ids(t) for t in text])

    sample = fitting_rows(docs.select("doc_id", "text"), labels, label, fit_rows)
    rows = sample.select("_label", words("text").alias("words")).toArrow()
    marks, used = rows["_label"].to_numpy().astype(np.int64), UsedWords.of(*flat_lists(rows["words"]))
    return SeverityModel.fit(used, marks if graded else severity_grades(used, (marks > 0).astype(float)))


def severity(spark: SparkSession, model: SeverityModel) -> Column:
    """``struct<severity, chance>`` over ``text``: expected grade, and chance of any toxicity."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity:double,chance:double>")
    def score(text: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        above = fitted.chances_above(np.array([fitted.position(word_ids(t)) for t in text], float))
        return pd.DataFrame({"severity": above.sum(1), "chance": above[:, 0]})

    return score("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document: ``doc_id, severity, chance, toxic``.

    ``toxic`` is set where toxicity is likelier than not.  Null and empty texts hold no
    words and get the severity of a text without any known word.
    """
    docs = read_table(spark, folder, "documents")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", severity(spark, model).alias("s")).select(
        "doc_id", "s.severity", "s.chance", (F.col("s.chance") >= 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not likely toxic, with their columns."""
    return docs.filter(severity(docs.sparkSession, fit_severity(docs, labels))["chance"] < 0.5)
