"""Toxicity scores from class-conditional Kneser-Ney word models.

Two bigram models, one of toxic and one of ordinary documents, each give a
text a log-likelihood.  What discounting takes from the pairs of a class goes
to a backoff that both share: the pairs of both classes together, and below
them how many different words precede a word.  Each class leans in it towards
the words it uses more by itself.  A pair seen once so says little, even after a
word that only one class knows, and an unseen pair says what its second word says.

The mean ratio per word and what exceeds ``MARGIN``, where toxic words stand
out, are turned into a probability by a logistic curve.

The models are fitted on a bounded number of labelled documents, of which every
word and pair is counted.  They reach every task, so texts are scored in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import logistic
from quarry.llm.storage import bound_batches, stored
from quarry.llm.words import hashed_rows

BATCH_BYTES = 2 << 20
BROADCAST_LIMIT = 32 << 20
MARGIN = 2.0       # log-likelihood ratio of strongly toxic words
FOLDS = 5          # parts of the labelled texts, each judged by the others for the curve
TURN = 21          # bits by which a pair's first word is rotated in its key


def _before(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word before each word, 0 at the start of a text."""
    before = np.roll(hashes, 1)
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return before


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << np.uint64(TURN) | before >> np.uint64(64 - TURN)) ^ word


def count_pairs(labelled: DataFrame) -> DataFrame:
    """How often each word follows each other one (0: the start) in ``toxic``
    and in ``ordinary`` texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for first, last, word, bounds in hashed_rows(batch.column(0), 16 * BATCH_BYTES):
                if not len(word):
                    continue
                before = _before(word, bounds)
                order = np.argsort(_pair_keys(before, word), kind="stable")
                before, word = before[order], word[order]
                toxic = np.repeat(marks[first:last], np.diff(bounds))[order]
                begin = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(word) != 0)))
                bad = np.add.reduceat(toxic, begin, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[begin].view(np.int64)), pa.array(word[begin].view(np.int64)),
                     pa.array(bad), pa.array(np.diff(begin, append=len(order)) - bad)],
                    names=["before", "word", "toxic", "ordinary"])

    counted = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).mapInArrow(
        count, "before bigint, word bigint, toxic bigint, ordinary bigint")
    return counted.groupBy("before", "word").agg(
        *[F.sum(name).cast("int").alias(name) for name in ("toxic", "ordinary")])


def _discount(counts: np.ndarray) -> float:
    """The Kneser-Ney discount, from the numbers of things seen once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once else 0.5


@dataclass
class Ratios:
    """Log-likelihood ratios, toxic over ordinary.  ``pairs``: keys in order and
    the ratio of the second word after the first.  ``words``: hashes in order
    and the ratio of each by itself."""

    pairs: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, before: np.ndarray, word: np.ndarray, counts: tuple[np.ndarray, np.ndarray]) -> Ratios:
        """From distinct pairs with their toxic and ordinary counts, each class
        with one at least."""
        words, second = np.unique(word, return_inverse=True)
        _, first = np.unique(before, return_inverse=True)
        single = []
        for seen in counts:
            own = np.bincount(second, seen)
            cut = _discount(own)
            single.append((np.maximum(own - cut, 0) + cut * np.count_nonzero(own) / len(words)) / own.sum())
        alone = np.log(single[0] / single[1])

        both = counts[0] + counts[1]
        cut, preceding = _discount(both), np.bincount(second) / len(word)
        shared = ((np.maximum(both - cut, 0) + cut * np.bincount(first)[first] * preceding[second])
                  / np.bincount(first, both)[first])
        after = []
        for seen, sign in zip(counts, (0.5, -0.5)):
            cut, total = _discount(seen), np.bincount(first, seen)[first]
            backoff = shared * np.exp(sign * alone[second])
            kinds = np.bincount(first, seen > 0)[first]
            after.append(np.where(total > 0, (np.maximum(seen - cut, 0) + cut * kinds * backoff)
                                  / np.maximum(total, 1), backoff))
        keys = _pair_keys(before, word)
        order = np.argsort(keys)
        return cls((keys[order], np.log(after[0] / after[1])[order].astype(np.float32)),
                   (words, alone.astype(np.float32)))

    def look_up(self, word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The ratio of every word of some texts after the one before it.  A
        word that neither class has seen says nothing."""
        found = np.zeros(len(word), np.float32)
        for keys, (known, ratios) in ((word, self.words), (_pair_keys(_before(word, bounds), word), self.pairs)):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.where(known[at] == keys, ratios[at], found)
        return found


def _evidence(ratios: Ratios, column: pa.Array) -> Iterator[np.ndarray]:
    """Inputs of the logistic curve for each text: one, the logarithms of its
    words' excess over the margin, summed and per 100 words, and the mean ratio."""
    for _, _, word, bounds in hashed_rows(column, BATCH_BYTES):
        size = np.diff(bounds)
        found = ratios.look_up(word, bounds) if len(word) else np.zeros(0)
        own, words = np.repeat(np.arange(len(size)), size), np.maximum(size, 1)
        excess = np.bincount(own, np.maximum(found - MARGIN, 0), len(size))
        yield np.stack([np.ones(len(size)), np.log1p(excess), np.log1p(100 * excess / words),
                        np.bincount(own, found, len(size)) / words], axis=1)


def _curve(inputs: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve, fitted on inputs of equal spread."""
    centre, spread = inputs[:, 1:].mean(axis=0), inputs[:, 1:].std(axis=0) + 1e-9
    weights = logistic.fit(np.column_stack([inputs[:, 0], (inputs[:, 1:] - centre) / spread]), truth)
    slopes = weights[1:] / spread
    return np.append(weights[0] - slopes @ centre, slopes)


@dataclass
class ToxicityModel:
    ratios: Ratios
    curve: np.ndarray


def _pooled(parts: list[pa.Table]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of several tables of counts, with the sums of these."""
    table = pa.concat_tables(parts)
    before, word = (table.column(name).to_numpy().view(np.uint64) for name in ("before", "word"))
    order = np.argsort(_pair_keys(before, word), kind="stable")
    before, word = before[order], word[order]
    begin = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(word) != 0))[:len(word)])
    toxic, ordinary = (np.add.reduceat(table.column(name).to_numpy()[order], begin) if len(begin)
                       else np.zeros(0, np.int32) for name in ("toxic", "ordinary"))
    return before[begin], word[begin], (toxic, ordinary)


def _ratios(parts: list[pa.Table]) -> Ratios | None:
    """None if a class has no words."""
    before, word, counts = _pooled(parts)
    return Ratios.of(before, word, counts) if all(seen.any() for seen in counts) else None


def _inputs(ratios: Ratios, labelled: DataFrame) -> np.ndarray:
    """The label of every row and the inputs that the curve gets for it."""
    shared = labelled.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, 4)), *_evidence(shared.value, batch.column(0))])
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)],
                                             names=["label", "one", "excess", "share", "mean"])

    found = labelled.select("text", "toxic").mapInArrow(
        measure, "label int, one double, excess double, share double, mean double").toArrow()
    shared.destroy()    # else every task's machine keeps a copy of each part's ratios
    return np.stack([column.to_numpy().astype(float) for column in found.columns], axis=1)


def fit(labelled: DataFrame, max_rows: int = 6_000) -> ToxicityModel | None:
    """Learn from rows with ``text`` and ``toxic`` (0 or 1); other labels are
    left out.  None if a class is missing.

    About ``max_rows`` documents, drawn by a hash of their text, are counted
    with all their words and pairs.  The logistic curve is fitted on the same
    documents, each judged by counts of the other parts of ``FOLDS``; equal
    texts are in one part, so none is judged by its own copy.
    """
    labelled = labelled.where("toxic in (0, 1)")
    share = min(1.0, max_rows / max(labelled.count(), 1))
    place = F.pmod(F.xxhash64("text", F.lit(9)), F.lit(1 << 30))
    sample = stored(labelled.where(place < int(share * (1 << 30))).select(
        F.col("text").cast("string"), F.col("toxic").cast("int"), (place % FOLDS).alias("fold")), "labelled-texts")
    folds = [sample.where(F.col("fold") == fold) for fold in range(FOLDS)]
    parts = [count_pairs(fold).toArrow() for fold in folds]
    ratios = _ratios(parts)
    if ratios is None:
        return None
    inputs = [np.zeros((0, 5))]
    for number, fold in enumerate(folds):
        others = _ratios(parts[:number] + parts[number + 1:])
        if others is not None:
            inputs.append(_inputs(others, fold))
    found = np.concatenate(inputs)
    if not len(found):     # too few rows to judge any by others: even odds at a ratio of zero
        return ToxicityModel(ratios, np.array([0.0, 0.0, 0.0, 1.0]))
    return ToxicityModel(ratios, _curve(found[:, 1:], found[:, 0]))


def score(model: ToxicityModel | None, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic (0 to 1), of
    every row of ``documents`` (``doc_id``, ``text``).  A text without words,
    or null, gets the score that a ratio of zero has; without a model every
    score is 0."""
    if model is None:
        return documents.select(F.col("doc_id").cast("bigint"), F.lit(0.0).alias("score"))
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, 4)), *_evidence(shared.value.ratios, batch.column(1))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(logistic.curve(found @ shared.value.curve))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id bigint, score double")
