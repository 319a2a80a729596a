"""Severity of toxic language, by cumulative-link ordinal regression.

A text is the set of its distinct words. One weight per word gives it a place on
a line, and ordered cuts on that line separate the grades: the chance of grade k
or worse is ``sigmoid(place - cut[k])``. All cuts share the weights, so the few
worst examples still profit from all others. The expected severity is the sum of
these chances.

Labels often say only whether a text is toxic. ``graded`` then tells mild from
severe by the number of words that stand mostly in toxic texts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from harvestry.llm.words import WordNumbers

WORD = re.compile(r"\w+")
#: Most labelled texts that a model is fitted on; they are gathered on the driver.
MOST_EXAMPLES = 10_000
#: Fewest examples that must hold a word for it to have a weight.
LEAST_TEXTS = 5


class SeverityModel(NamedTuple):
    """Weights by word number, and the cuts between grades, ascending."""

    weights: dict[int, float]
    cuts: tuple[float, ...]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@F.arrow_udf(ArrayType(LongType()))
def word_numbers(texts: pa.Array) -> pa.Array:
    """Column function: numbers of the distinct words of each text."""
    numbers = WordNumbers()
    return pa.array([numbers.of(list(distinct_words(t.as_py()))).view(np.int64) for t in texts],
                    pa.list_(pa.int64()))


def telling(toxic: np.ndarray, columns: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words stand in toxic texts, or in clean ones, more often than chance explains.

    The bar rises with the number of words, so that about none passes it by luck.
    """
    texts = np.bincount(columns, minlength=width)
    in_toxic = np.bincount(columns, np.repeat(toxic, np.diff(starts)), width)
    share = toxic.mean()
    beyond = np.abs(in_toxic - texts * share) / np.sqrt(np.maximum(texts, 1) * share * (1 - share))
    return (texts >= LEAST_TEXTS) & (beyond > np.sqrt(2 * np.log(width + 1)))


def graded(toxic: np.ndarray, columns: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Grades 0 (clean), 1 (mild) and 2 (severe) of texts labelled toxic or not.

    Severe are those toxic texts in which more telling words than in the median
    toxic text stand mostly in toxic texts.
    """
    in_toxic = np.bincount(columns, np.repeat(toxic, np.diff(starts)), width)
    marks = in_toxic > 0.5 * np.bincount(columns, minlength=width)
    rows = np.repeat(np.arange(len(toxic)), np.diff(starts))
    count = np.bincount(rows, marks[columns], len(toxic))
    return toxic.astype(int) + ((toxic > 0) & (count > np.median(count[toxic > 0])))


def fit_grades(grades: np.ndarray, columns: np.ndarray, starts: np.ndarray, width: int,
               steps: int = 1500, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and cuts that make the grades likeliest, by Adam over all examples.

    ``columns[starts[i]:starts[i + 1]]`` are the word columns of example i.
    """
    sizes, levels = np.diff(starts), int(grades.max(initial=0))
    rows = np.repeat(np.arange(len(grades)), sizes)
    at_least = np.array([np.clip((grades >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, levels + 1)])
    # Parameters: weights, first cut, and logarithms of the gaps between cuts.
    first = np.log(1 / at_least - 1)
    x = np.concatenate([np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    one_hot = grades[:, None] == np.arange(levels + 1)
    for step in range(1, steps + 1):
        gaps = np.exp(x[width + 1:])
        cuts = x[width] + np.concatenate(([0], np.cumsum(gaps)))
        place = np.bincount(rows, x[columns], len(grades))
        up = 1 / (1 + np.exp(-np.clip(place[:, None] - cuts, -30, 30)))  # chance of grade k or worse
        up = np.pad(up, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = up * (1 - up)
        chance = np.maximum((up[:, :-1] - up[:, 1:])[one_hot], 1e-12)
        to_place = -(slope[:, :-1] - slope[:, 1:])[one_hot] / chance / len(grades)
        by_cut = np.array([(slope[:, k] * (one_hot[:, k] / chance - one_hot[:, k - 1] / chance)).sum()
                           for k in range(1, levels + 1)]) / len(grades)
        beyond = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, to_place[rows], width) + decay * x[:width],
                                   beyond[:1], beyond[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        x -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:width], x[width] + np.concatenate(([0], np.cumsum(np.exp(x[width + 1:]))))


def fit_severity(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> SeverityModel:
    """A model of the labels (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Of more than ``most_examples`` labels, those with the smallest hashes of their
    id are taken. Null labels are left out. Labels that are all alike give a model
    that calls nothing toxic.
    """
    chosen = (labels.select("doc_id", "toxic").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_examples))
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("toxic", word_numbers("text").alias("words")).toArrow())
    toxic = examples["toxic"].to_numpy().astype(float) > 0
    if toxic.all() or not toxic.any():
        return SeverityModel({}, (30.0,))
    words = examples["words"].combine_chunks()
    numbers, columns = np.unique(words.flatten().to_numpy(), return_inverse=True)
    starts = words.offsets.to_numpy() - words.offsets[0].as_py()
    kept = telling(toxic.astype(float), columns, starts, len(numbers))
    starts = np.concatenate(([0], np.cumsum(kept[columns])))[starts]
    columns = (np.cumsum(kept) - 1)[columns[kept[columns]]]
    width = int(kept.sum())
    grades = graded(toxic.astype(float), columns, starts, width)
    weights, cuts = fit_grades(grades, columns, starts, width)
    return SeverityModel(dict(zip(numbers[kept].view(np.uint64).tolist(), weights.tolist(), strict=True)),
                         tuple(cuts.tolist()))


class _WordWeights(dict):
    """Weights by word."""

    def __init__(self, model: SeverityModel):
        super().__init__()
        self.model, self.numbers = model, WordNumbers(1)

    def __missing__(self, word: str) -> float:
        if len(self) >= 500_000:
            self.clear()
        weight = self[word] = self.model.weights.get(self.numbers[word], 0.0)
        return weight


def severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> Column:
    """The chances of each grade or worse (``array<double>``) of a text column.

    They depend on the text alone. Null and empty texts have no words, which leaves
    the chances of the cuts alone. The model is broadcast; its size is bounded by
    the examples that it was fitted on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ArrayType(DoubleType()))
    def chances(texts: pa.Array) -> pa.Array:
        weights = _WordWeights(shared.value)
        places = np.array([sum(map(weights.__getitem__, distinct_words(t.as_py()))) for t in texts])
        up = 1 / (1 + np.exp(-np.clip(places[:, None] - np.array(shared.value.cuts), -500, 500)))
        return pa.array(list(up), pa.list_(pa.float64()))

    return chances(F.col(text))


def score_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_severity`` (0 to the worst grade), ``toxic_chance`` and ``toxic``.

    Columns of these names are replaced; all rows and other columns stay.
    """
    chances = F.col("_grades")
    return (docs.withColumn("_grades", severity(docs, model, text))
            .withColumn("expected_severity", F.aggregate(chances, F.lit(0.0), lambda a, x: a + x))
            .withColumn("toxic_chance", chances[0]).withColumn("toxic", chances[0] >= 0.5)
            .drop("_grades"))
