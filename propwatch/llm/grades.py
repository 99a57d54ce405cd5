"""Text quality as an ordered grade: a cumulative-link regression on graded ratings.

One weight per hashed text feature gives a document's score; ordered thresholds on that score give the
probability of reaching each grade, and so the expected grade and the chance of at least a given grade."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.llm.common import with_text_columns

FEATURES = 1 << 18


def features(text: str) -> list[int]:
    """Hashed features of a text: its distinct words, the marks its words end on, and how much it repeats."""
    words = text.lower().split()
    distinct = set(words)
    named = {w.strip(".,;:!?\"'()") for w in distinct}
    named |= {f"end {w[-1]}" for w in distinct if not w[-1].isalnum() and w[-1] not in ".,"}
    named |= {f"variety {10 * len(distinct) // len(words) if words else 'none'}", f"length {len(words).bit_length()}"}
    return list({zlib.crc32(x.encode()) % FEATURES for x in named})


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class GradeModel:
    """Weights and thresholds; ``thresholds[k]`` parts the grades up to k from those above."""

    def __init__(self, grades: int):
        self.weights = np.zeros(FEATURES)
        self.thresholds = np.arange(1, grades) - grades / 2

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, one row per score."""
        return sigmoid(scores[:, None] - self.thresholds)

    def score(self, found: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in found])

    def fit(self, found: list[list[int]], grades: np.ndarray, rounds: int = 12, rate: float = 0.1,
            least_documents: int = 5, shrink: float = 1e-5, seed: int = 0) -> "GradeModel":
        """Maximum likelihood by adaptive gradient steps on one document at a time. Features of fewer than
        ``least_documents`` documents keep the weight 0."""
        count = np.bincount(np.concatenate([np.array(f, np.int64) for f in found]), minlength=FEATURES)
        found = [np.array([i for i in f if count[i] >= least_documents], np.int64) for f in found]
        power, own_power = np.full(FEATURES, 1e-6), np.full(len(self.thresholds), 1e-6)
        draws = np.random.default_rng(seed)
        last = len(self.thresholds)
        for _ in range(rounds):
            for i in draws.permutation(len(found)).tolist():
                f, grade = found[i], grades[i]
                reach = sigmoid(self.weights[f].sum() - self.thresholds)
                low = 1.0 if grade == 0 else reach[grade - 1]
                high = 0.0 if grade == last else reach[grade]
                # The likelihood is low - high; its slope in the score, and in each threshold.
                chance = max(low - high, 1e-9)
                slope = np.zeros(last)
                if grade > 0:
                    slope[grade - 1] = -low * (1 - low) / chance
                if grade < last:
                    slope[grade] = high * (1 - high) / chance
                step = -slope.sum() - shrink * self.weights[f]
                power[f] += step * step
                self.weights[f] += rate * step / np.sqrt(power[f])
                own_power += slope * slope
                self.thresholds = np.maximum.accumulate(self.thresholds + rate * slope / np.sqrt(own_power))
        return self


def fit_grades(documents: DataFrame, ratings: DataFrame, column: str = "text", key: str = "doc_id",
               grade: str = "grade", most_rated: int = 20_000) -> GradeModel:
    """Fit on the rated documents, or on ``most_rated`` of them chosen by a hash of their key.

    Ratings are whole numbers from 0; rows without key or grade, and ratings of unknown documents, are
    ignored. Without any usable rating this is an error."""
    rated = (ratings.where(F.col(key).isNotNull() & F.col(grade).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.max(F.col(grade)).cast("long").alias("_grade")).orderBy(F.xxhash64("_key"), "_key").limit(most_rated))
    joined = documents.select(F.col(key), F.col(column)).join(F.broadcast(rated), F.col(key) == F.col("_key"))
    rows = with_text_columns(joined.select("_grade", column), column, [T.StructField("found", T.ArrayType(T.IntegerType()))],
                             lambda: lambda texts: [list(map(features, texts))], keep_text=False).toArrow()
    if not rows.num_rows:
        raise ValueError("no rated documents to learn from")
    grades = rows.column("_grade").to_numpy()
    return GradeModel(max(2, int(grades.max()) + 1)).fit(rows.column("found").to_pylist(), grades)


def grade_documents(documents: DataFrame, model: GradeModel, column: str = "text", select_from: int | None = None,
                    least_chance: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` (of reaching grade ``select_from``, by default the highest) and
    ``selected`` (that chance is at least ``least_chance``).

    Null texts count as empty. Columns named like the new ones are replaced, others pass through."""
    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("top_chance", T.DoubleType()),
              T.StructField("selected", T.BooleanType())]
    place = (select_from or len(model.thresholds)) - 1

    def make():
        def work(texts: list[str]) -> list:
            reach = model.at_least(model.score(list(map(features, texts))))
            return [reach.sum(axis=1), reach[:, place], reach[:, place] >= least_chance]

        return work

    return with_text_columns(documents, column, fields, make, keep_text=True)
