"""Log-likelihood of whole documents under a recurrent language model.

Words are counted over the whole training corpus.  The most frequent ones, and
groups of the others by their last letters, are the symbols of a gated
recurrent network (``gru``).  A word's probability is that of its symbol after
all that came before in the document, times the word's share of its group.

The network is begun on a bounded sample and then trained on every training
document: each task improves a copy on the texts that it holds, and the copies
are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import gru
from quarry.llm.storage import binary_array, bound_batches, stored
from quarry.llm.words import DARK_BYTES, LOWER, hash_words, release_memory, row_slices, text_bytes, word_spans
from quarry.operators.joins import lookup_join

END = np.uint64(1)            # stands for the end of a document among the word hashes
GROUPS = 256                  # symbols shared by words with the same ending
OWN = gru.SYMBOLS - GROUPS    # symbols of single words; the first is the end
COMMON = 1 << 18              # most frequent words, looked up without a join
BATCH_BYTES = 2 << 20
HELD_SYMBOLS = 4_000_000      # symbols that a task gathers to read texts side by side
MODELS = 64                   # networks averaged in one step
BROADCAST_LIMIT = 32 << 20


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, end row, token hashes, endings, token boundaries)`` for
    runs of rows; every row's last token is ``END``."""
    data, bounds = text_bytes(column)
    for first, last in row_slices(bounds, BATCH_BYTES):
        part = data[bounds[first]:bounds[last]]
        cuts = bounds[first:last + 1] - bounds[first]
        starts, ends = word_spans(part, cuts, DARK_BYTES)
        ending = np.zeros(len(starts), np.int64)
        for back in (1, 2, 3):
            ending = ending * 37 + LOWER[part[np.maximum(ends - back, starts)]]
        words = np.searchsorted(starts, cuts)
        yield (first, last, np.insert(hash_words(part, starts, ends), words[1:], END),
               np.insert(ending % GROUPS, words[1:], 0), words + np.arange(len(cuts)))


def count_tokens(documents: DataFrame) -> DataFrame:
    """Hash (``word``), ``ending`` and number ``n`` of every token of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, endings, _ in _tokens(batch.column(0)):
                words, at, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(endings[at]), pa.array(n)], names=["word", "ending", "n"])

    found = documents.select(F.col("text").cast("string")).mapInArrow(
        count, "word bigint, ending bigint, n bigint")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """``counts``: ``word`` and ``n`` of the rarer words.  ``common``: hashes
    of the others in order, with their counts and symbols.  ``groups``: the sum
    of ``n + 1`` over the words of each ending, and one for unseen words."""

    counts: DataFrame
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    groups: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if rare or unseen) and symbol of every token."""
        words, n, symbols = self.common
        if not len(words):
            return np.zeros(len(tokens), np.int64), np.where(tokens == END, gru.START, OWN + endings)
        at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
        known = words[at] == tokens
        own = np.where(known, symbols[at], -1)
        return np.where(known, n[at], 0), np.where(own >= 0, own, OWN + endings)


def _vocabulary(documents: DataFrame) -> Vocabulary:
    counts = stored(count_tokens(documents), "token-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    level = F.floor(F.log2("n") * 4)
    least, held = 1 << 20, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > COMMON:
            break
        least = row["level"]
    frequent = (level >= least) | (F.col("word") == int(END))
    found = counts.where(frequent).toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    endings, n = found.column("ending").to_numpy(), found.column("n").to_numpy()
    symbols = np.full(len(words), -1)
    first = np.lexsort((words, -n, words != END))[:OWN]     # the end, then the commonest words
    symbols[first] = np.arange(len(first))
    rest = counts.where(~frequent)
    groups = np.ones(GROUPS)
    for ending, total in rest.groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():
        groups[ending] += total
    shared = symbols < 0
    groups += np.bincount(endings[shared], n[shared] + 1, GROUPS)
    order = np.argsort(words)
    return Vocabulary(rest.select("word", "n"), (words[order], n[order], symbols[order]), groups, tokens, distinct)


def _symbols(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, limit: int) -> Iterator[np.ndarray]:
    """Symbols of all texts in a row, in pieces of about ``limit``."""
    held: list[np.ndarray] = []
    for batch in batches:
        for _, _, tokens, endings, _ in _tokens(batch.column(0)):
            held.append(vocabulary.look_up(tokens, endings)[1].astype(np.int16))
            if sum(map(len, held)) >= limit:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _averaged(networks: DataFrame) -> np.ndarray | None:
    """Mean of the ``weights``, by how many symbols each has ``seen``; at most
    ``MODELS`` networks meet in one place."""
    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(gru.WEIGHTS), 0
        for batch in batches:
            for weights, n in zip(binary_array(batch.column(0), np.float32, gru.WEIGHTS), batch.column(1).to_pylist()):
                total, seen = total + weights * float(n), seen + n
        if seen:
            yield pa.RecordBatch.from_pydict({"weights": [(total / seen).astype(np.float32).tobytes()], "seen": [seen]})

    while (count := networks.count()) > MODELS:
        dealt = networks.repartition(-(-count // (MODELS // 2)))
        networks = stored(dealt.mapInArrow(mean, "weights binary, seen bigint"), "networks")
    rows = networks.collect()
    if not rows:
        return None
    seen = np.array([row.seen for row in rows], float)
    return (np.stack([np.frombuffer(row.weights, np.float32) for row in rows])
            * (seen / seen.sum())[:, None]).sum(axis=0).astype(np.float32)


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    weights: np.ndarray


def fit(documents: DataFrame, sample_tokens: int = 1_500_000) -> LanguageModel:
    """Learn from the ``text`` of all ``documents``.

    All words are counted and all texts train the network.  Only its starting
    point, which the copies need in common, comes from a sample of about
    ``sample_tokens`` tokens, drawn by a hash of the text.  Without documents
    every word is unseen and the network knows nothing.
    """
    bound_batches(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("text").cast("string"))
    vocabulary = _vocabulary(texts)
    shared = context.broadcast((vocabulary.common, vocabulary.groups))

    def trained(texts: DataFrame, start: np.ndarray, rates: tuple[float, ...]) -> np.ndarray:
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = Vocabulary(None, *shared.value, 0, 0)
            network, seen = start, 0
            for symbols in _symbols(batches, words, HELD_SYMBOLS):
                for rate in rates:
                    trainer = gru.Trainer(network, rate)
                    trainer.read(symbols)
                    network = trainer.weights
                seen += len(symbols)
            release_memory()
            if seen:
                yield pa.RecordBatch.from_pydict({"weights": [network.tobytes()], "seen": [seen]})

        found = _averaged(stored(texts.mapInArrow(train, "weights binary, seen bigint"), "networks"))
        return start if found is None else found

    share = min(1.0, sample_tokens / max(vocabulary.tokens, 1))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))
    begun = trained(texts.where(drawn).repartition(1), gru.new_weights(), (0.02, 0.01, 0.005))
    return LanguageModel(vocabulary, trained(texts, begun, (0.002,)))


def _log10_sum(name: str) -> Column:
    return F.sum(F.log10(F.coalesce(name, F.lit(0)) + 1.0))


def score(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (``doc_id``, ``text``) with ``n_tokens`` (its
    words and an end), ``n_known`` (those that training documents hold),
    ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (log10 probability by the model).  A null text is empty and has
    only its end."""
    spark = documents.sparkSession
    vocabulary = model.vocabulary
    shared = spark.sparkContext.broadcast((vocabulary.common, vocabulary.groups, model.weights))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("frequency", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, groups, weights = shared.value
        words = Vocabulary(None, common, groups, 0, 0)
        held: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            symbols = np.concatenate([row[-1] for row in held]).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([row[1] for row in held]))])
            found = gru.log10_likelihoods(weights, symbols, bounds)
            ids, sizes, known, frequency, share, rare = (
                [row[i] for row in held] for i in range(6))
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(known)),
                 pa.array(np.concatenate(frequency)), pa.array(found + np.concatenate(share)), pa.concat_arrays(rare)],
                schema=schema)

        for batch in batches:
            for first, last, tokens, endings, bounds in _tokens(batch.column(1)):
                n, symbols = words.look_up(tokens, endings)
                in_group = symbols >= OWN
                logs = np.log10(n + 1.0)
                share = np.where(in_group, logs - np.log10(groups[endings]), 0.0)
                sums = [np.add.reduceat(values, bounds[:-1]) for values in ((n > 0).astype(np.int64), logs, share)]
                cuts = np.concatenate([[0], np.cumsum(n == 0)])[bounds]
                rare = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens[n == 0].view(np.int64)))
                held.append((batch.column(0).slice(first, last - first), np.diff(bounds), *sums, rare,
                             symbols.astype(np.int16)))
                if sum(len(row[-1]) for row in held) >= HELD_SYMBOLS:
                    yield flushed()
                    held = []
            release_memory()
        if held:
            yield flushed()

    bound_batches(spark)
    found = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id bigint, n_tokens bigint, n_known bigint, frequency double, score double, rare array<bigint>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "likelihoods")
    rare = found.select("row", F.explode("rare").alias("word"))
    added = (lookup_join(rare, vocabulary.counts, ["word"], "inner", BROADCAST_LIMIT).groupBy("row")
             .agg(F.count("n").alias("more"), _log10_sum("n").alias("rarer")))
    more = F.coalesce("rarer", F.lit(0.0))
    unit = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return found.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("frequency") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + more).alias("score"))
