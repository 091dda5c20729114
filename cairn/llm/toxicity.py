"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. From a bounded sample of labelled documents, words and word stems that mark toxic
   texts are dealt into several lexicons.  Each lexicon, and each pattern of shouting,
   is a voter on every document.
2. A generative label model looks at how the voters agree over all documents.  It
   estimates how often each is right and how they depend on each other, and turns
   every combination of votes into a probability.
3. A linear classifier learns these probabilities from word features of the sample,
   and so also knows words that are in no lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, with_fields
from cairn.llm.spans import LOWER, mix, slices, span_hashes, utf8, word_spans

#: Labelled documents that the lexicons and the classifier are fitted on, at most.
FIT_ROWS = 10_000
BUCKETS = 1 << 20
#: Bytes of a word that count as its stem, beside the whole word.
STEMS = (5, 6, 7)
LEXICONS, LEXICON_WORDS = 8, 400
PATTERNS = 2
MODEL_FEATURES = 3000
#: A feature must stand in as many documents of the sample.
LEAST_DOCUMENTS = 3
#: The share of toxic documents among those with a feature, for the classifier and for the lexicons.
TELLING, PRECISE = 0.4, 0.8
#: Log odds that a human label adds to the verdict of the voters.
LABEL_WEIGHT = 4.0

GAPS = np.ones(256, dtype=bool)
GAPS[97:123] = GAPS[128:] = False


def word_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: text number and bucket, ordered by text.

    Features are the words, their stems, and stems of two or more and of three or more words
    of a text.  With ``wanted``, a mask of buckets, others are left out.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, GAPS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, offsets)))
    whole = np.unique(text << 20 | (span_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64))
    parts = [whole]
    for size in STEMS:
        long = ends - starts > size
        if long.any():
            stem = mix(span_hashes(data, starts[long], starts[long] + size) + np.uint64(size))
            found, seen = np.unique(text[long] << 40 | (stem >> np.uint64(24)).astype(np.int64), return_counts=True)
            for times in (1, 2, 3):
                again = found[seen >= times]
                bucket = mix((again & (1 << 40) - 1).astype(np.uint64) + np.uint64(times << 48)) % np.uint64(BUCKETS)
                parts.append(again >> 40 << 20 | bucket.astype(np.int64))
    both = np.concatenate(parts)
    if wanted is not None:
        both = both[wanted[both & BUCKETS - 1]]
    both = np.unique(both)
    return both >> 20, both & BUCKETS - 1


def pattern_votes(column: pa.Array) -> np.ndarray:
    """One column per pattern: mostly capitals, and an exclamation mark for every ten words."""
    data, offsets = utf8(column)
    total = lambda hit: np.diff(np.concatenate(([0], np.cumsum(hit)))[offsets])
    upper, lower = total((data >= 65) & (data <= 90)), total((data >= 97) & (data <= 122))
    return np.column_stack((upper > lower, 10 * total(data == 33) > total(data == 32) + 1))


@dataclass
class LabelModel:
    """A probability of the label for every combination of votes.

    Votes are taken as normally distributed around a mean per class with a common covariance,
    which holds the correlations of the voters; so voters that repeat each other count less.
    """

    weights: np.ndarray
    offset: float

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, start: np.ndarray, turns: int = 25) -> LabelModel:
        """``votes`` has the combinations and ``counts`` how many documents cast them; ``start`` is
        a first guess of the probability of each."""
        posterior = start.astype(float)
        model = cls(np.zeros(votes.shape[1]), -np.inf)
        for _ in range(turns):
            one, zero = counts * posterior, counts * (1 - posterior)
            if min(one.sum(), zero.sum()) < 1:
                break
            means = [(w @ votes) / w.sum() for w in (zero, one)]
            spread = sum((w[:, None] * (votes - m)).T @ (votes - m) for w, m in zip((zero, one), means)) / counts.sum()
            weights = np.linalg.solve(spread + 0.01 * np.eye(votes.shape[1]), means[1] - means[0])
            offset = np.log(one.sum() / zero.sum()) - weights @ (means[0] + means[1]) / 2
            model = cls(weights, float(offset))
            posterior = model.probability(votes)
        return model

    def probability(self, votes: np.ndarray, label: np.ndarray | float = 0.5) -> np.ndarray:
        """The probability given the votes and, where there is one, a human label, which may be wrong."""
        odds = np.clip(votes @ self.weights + self.offset, -LABEL_WEIGHT, LABEL_WEIGHT) + LABEL_WEIGHT * (2 * label - 1)
        return 1 / (1 + np.exp(-odds))


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.03, turns: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by accelerated gradient steps; the last column of ``x`` is 1."""
    width = x.shape[1] - 1
    weights, offset = np.zeros(width + 1), np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6))
    weights[-1] = offset
    guess = np.random.Generator(np.random.PCG64(1)).random(width + 1).astype(np.float32)
    for _ in range(20):
        guess = x.T @ (x @ guess)
        guess /= np.linalg.norm(guess)
    step = 1 / (0.25 * np.linalg.norm(x.T @ (x @ guess)) + penalty)
    last, shrink = weights.copy(), np.append(np.full(width, penalty), 0)
    for turn in range(turns):
        ahead = weights + turn / (turn + 3) * (weights - last)
        error = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -30, 30))) - target
        last, weights = weights, ahead - step * (x.T @ error.astype(np.float32) + shrink * ahead)
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Weights of all feature buckets, and the voters that they were learned from."""

    weights: np.ndarray
    offset: float


def choose_voters(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lexicon of each bucket (0: none), and the buckets that tell most about the label.

    ``features`` lists text numbers and buckets, part by part."""
    toxic = labels.sum()
    ones, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for rows, buckets in features:
        ones += np.bincount(buckets, labels[rows], BUCKETS)
        total += np.bincount(buckets, minlength=BUCKETS)
    expected = total * toxic / len(labels)
    score = np.where(total >= LEAST_DOCUMENTS, (ones - expected) / np.sqrt(expected + 1), 0)
    precise = np.where(ones >= PRECISE * total, score, 0)
    best = np.argsort(-precise, kind="stable")[:LEXICON_WORDS]
    best = best[precise[best] > 0]
    lexicon = np.zeros(BUCKETS, np.int8)
    lexicon[best] = 1 + np.arange(len(best)) % LEXICONS
    score = np.where(ones >= TELLING * total, score, 0)
    telling = np.argsort(-score, kind="stable")[:MODEL_FEATURES]
    return lexicon, telling[score[telling] > 0]


def votes_of(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """Zeros and ones: a row per text, a column per voter."""
    rows, buckets = word_features(column, lexicon > 0)
    votes = np.zeros((len(column), LEXICONS + PATTERNS), dtype=np.int64)
    votes[rows, lexicon[buckets] - 1] = 1
    votes[:, LEXICONS:] = pattern_votes(column)
    return votes


def vote_counts(docs: DataFrame, text: str, lexicon: np.ndarray) -> pd.DataFrame:
    """How many documents cast each combination of votes, as a bit pattern; at most 2 to the
    number of voters, however many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            votes = votes_of(batch.column(text), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(votes @ (1 << np.arange(votes.shape[1])))], names=["votes"])

    return docs.select(text).mapInArrow(cast, "votes long").groupBy("votes").count().toPandas()


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``key``, ``label`` 0 or 1) and the votes on all of ``docs``.

    The ``fit_rows`` labelled keys with the smallest hash are used, with one text each: the last in
    order where a key has several.  NULL keys and labels are passed over; a key labelled twice counts
    as toxic if one label says so.  With no labels of both kinds the model gives every text the share of toxic labels.
    """
    need(docs, key, text)
    need(labels, key, label)
    python_ready(docs.sparkSession)
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled")) \
        .agg(F.max(label).alias("toxic_label")).orderBy(F.xxhash64("labelled"), "labelled").limit(fit_rows)
    sample = docs.select(F.col(key).alias("document"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), F.col("document") == F.col("labelled")) \
        .groupBy("labelled", "toxic_label").agg(F.max("text").alias("text")).toArrow().sort_by("labelled")
    truth = sample.column("toxic_label").to_numpy().astype(float)
    if not len(truth) or truth.min() == truth.max():
        share = (truth.sum() + 0.5) / (len(truth) + 1) if len(truth) else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))) if 0 < share < 1 else -30.0)
    # small parts and short numbers, since all this happens on the driver
    parts = [part.column("text") for part in slices(iter(sample.select(["text"]).to_batches()), "text", 1 << 20)]
    firsts = np.cumsum([0, *map(len, parts)])
    features = []
    for part, first in zip(parts, firsts):
        rows, buckets = word_features(part)
        features.append(((rows + first).astype(np.int32), buckets.astype(np.int32)))
    lexicon, telling = choose_voters(features, truth)

    cast = vote_counts(docs, text, lexicon)
    unpack = lambda bits: (np.asarray(bits)[:, None] >> np.arange(LEXICONS + PATTERNS)) & 1
    sample_votes = np.concatenate([votes_of(part, lexicon) for part in parts])
    supervised = LabelModel.fit(sample_votes, np.ones(len(truth)), truth, turns=1)
    combinations = unpack(cast["votes"])
    model = LabelModel.fit(combinations, cast["count"].to_numpy().astype(float), supervised.probability(combinations))

    place = np.full(BUCKETS, -1)
    place[telling] = np.arange(len(telling))
    x = np.zeros((len(truth), len(telling) + 1), np.float32)
    x[:, -1] = 1
    for rows, buckets in features:
        used = place[buckets] >= 0
        x[rows[used], place[buckets[used]]] = 1
    learned, offset = fit_linear(x, model.probability(sample_votes, truth))
    weights = np.zeros(BUCKETS, np.float32)
    weights[telling] = learned
    return ToxicityModel(weights, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely each whole text is toxic.

    NULL and empty texts get the score of a text without any known word.  Every row is kept;
    a column already named ``score`` is replaced.
    """
    need(docs, text)
    python_ready(docs.sparkSession)
    schema = with_fields(docs, **{score: T.DoubleType()})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.weights != 0
        for batch in slices(batches, text):
            rows, buckets = word_features(batch.column(text), known)
            total = np.bincount(rows, shared.value.weights[buckets], batch.num_rows) + shared.value.offset
            values = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([values if n == score else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: its key's checksum leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))
