"""Quality classification by ordinal regression on graded ratings.

A document's score is the sum of the weights of the distinct tokens it holds,
looked up by hash.  Ordered thresholds cut the score into grades (a cumulative
logit model), so all grades share the weights.  The model gives each document
an expected grade and the probability of reaching the grade asked for.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.common import in_pieces

BUCKETS = 1 << 18
#: Documents count as good from this probability on.  Losing a good one is worse than keeping a dull one.
LEAST_GOOD = 0.3
#: Runs of letters, and runs of symbols, which mark tables, markup and noise.
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


class Buckets(dict):
    """The bucket of each token, remembered while there are few enough: each
    task has its own, and all of an executor's share its memory."""

    MOST = 100_000

    def __missing__(self, token: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        bucket = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket


def features(text: str, buckets: Buckets) -> np.ndarray:
    """The buckets of the distinct tokens of a text."""
    tokens = set(TOKEN.findall(text.lower()))
    return np.unique(np.fromiter(map(buckets.__getitem__, tokens), np.int32, len(tokens)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """Per score and grade from 1 on, the probability of that grade or more."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(sets: list[np.ndarray], grades: np.ndarray, n_grades: int, l1: float = 0.07, steps: int = 80) -> OrdinalModel:
    """Accelerated proximal gradient descent.  The penalty ``l1``, times
    the root of the number of rows, leaves only the tokens that matter; it is
    taken off for a last fit on those, with a
    small quadratic one in its place."""
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    rows, columns = np.repeat(np.arange(len(sets)), lengths), np.concatenate([*sets, np.zeros(0, np.int32)])
    used, columns = np.unique(columns, return_inverse=True)
    thresholds = np.linspace(-1.0, 1.0, n_grades - 1)
    weights = np.zeros(len(used))

    def slopes(scores: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the negative log-likelihood, by score and by threshold."""
        sure = np.full((len(scores), 1), 1.0)
        below = np.hstack([0 * sure, 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -50, 50))), sure])
        i = np.arange(len(scores))
        low, high = below[i, grades], below[i, grades + 1]
        p = np.maximum(high - low, 1e-12)
        down, up = low * (1 - low) / p, high * (1 - high) / p
        cut = np.bincount(grades, down, n_grades + 1)[1:n_grades] - np.bincount(grades + 1, up, n_grades + 1)[1:n_grades]
        return up - down, cut

    for penalty, ridge in ((l1 * len(sets) ** 0.5, 0.0), (0.0, 0.05)):
        if ridge:  # the last fit: only the tokens left
            left = np.flatnonzero(weights)
            place = np.full(len(used), -1)
            place[left] = np.arange(len(left))
            inside = place[columns] >= 0
            rows, columns, used, weights = rows[inside], place[columns[inside]], used[left], weights[left]
        seen = np.maximum(np.bincount(columns, minlength=len(used)), 1.0)
        crowd = np.bincount(rows, minlength=len(sets)).max(initial=1)
        rate = 1.0 / (0.25 * seen * np.sqrt(crowd) + ridge)  # common tokens take smaller steps
        ahead, ahead_cuts, momentum = weights, thresholds, 1.0
        for _ in range(steps):
            by_score, by_cut = slopes(np.bincount(rows, ahead[columns], len(sets)), ahead_cuts)
            stepped = ahead - rate * (np.bincount(columns, by_score[rows], len(used)) + ridge * ahead)
            stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * penalty, 0)
            cuts = np.sort(ahead_cuts - by_cut / max(len(sets), 1))
            following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            if (ahead - stepped) @ ((stepped - weights) / rate) > 0:
                following = momentum = 1.0  # the pace carried it too far: start anew from here
            ahead = stepped + (momentum - 1) / following * (stepped - weights)
            ahead_cuts = np.sort(cuts + (momentum - 1) / following * (cuts - thresholds))
            weights, thresholds, momentum = stepped, cuts, following
    whole = np.zeros(BUCKETS)
    whole[used] = weights
    return OrdinalModel(whole, thresholds)


def _found(texts: pa.Array, buckets: Buckets) -> list[np.ndarray]:
    return [features(t.as_py() or "", buckets) for t in texts]


def train(rated: DataFrame, n_grades: int = 3) -> OrdinalModel:
    """Fit a model on ``rated`` (``text, grade``), grades from 0: a sample of
    bounded size, as :func:`rated_documents` gives it.  Without any rows every
    document scores 0.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"grade": batch.column(0), "found": [f.tobytes() for f in _found(batch.column(1), buckets)]},
                                             pa.schema([("grade", pa.int32()), ("found", pa.binary())]))

    rows = rated.select("grade", "text").mapInArrow(sets, "grade int, found binary").collect()
    rows.sort()  # the same model whatever order the rows come in
    return fit([np.frombuffer(r.found, np.int32) for r in rows], np.array([r.grade for r in rows], np.int64), n_grades)


class Grader:
    """Grades texts within a task."""

    def __init__(self, model: OrdinalModel):
        self.model, self.buckets = OrdinalModel(model.weights.astype(np.float32), model.thresholds), Buckets()

    def reaches(self, texts: pa.Array) -> np.ndarray:
        scores = [self.model.weights[f].sum(dtype=float) for f in _found(texts, self.buckets)]
        return self.model.reaches(np.array(scores, float))


def grade(documents: DataFrame, model: OrdinalModel, wanted: int) -> DataFrame:
    """``doc_id, expected_grade, p_wanted`` for every document;
    ``p_wanted`` is the probability of the grade ``wanted`` or more.

    NULL counts as the empty text, which holds no tokens and scores 0.
    Repeated doc_ids give repeated rows; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(model)
        for batch in in_pieces(batches):
            reached = grader.reaches(batch.column(1))
            columns = [batch.column(0), pa.array(reached.sum(axis=1)), pa.array(reached[:, wanted - 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "p_wanted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, expected_grade double, p_wanted double")


def rated_documents(documents: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``doc_id, text, grade`` of documents with a grade from their labels: 0
    toxic, 1 of low quality, 2 good.  Documents without a label of either kind
    that is needed are left out.

    At most ``most_rows`` documents are taken, those with the lowest hashes of
    their doc_id.  They are picked by doc_id alone, so no text is shuffled."""
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1))
    graded = labels.select("doc_id", rating.alias("grade")).filter("grade is not null")
    some = graded.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most_rows)
    return documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def good_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_GOOD) -> DataFrame:
    """The documents that are good with a probability of ``least`` or more,
    with all their columns.  Every row is judged by its own text where it is
    read, with or without a doc_id."""
    model = train(rated_documents(documents, labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(model)
        for batch in in_pieces(batches):
            yield batch.filter(pa.array(grader.reaches(batch.column("text"))[:, 1] >= least))

    return documents.mapInArrow(good, documents.schema)
