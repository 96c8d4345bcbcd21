"""Document quality from the text and from where it was published.

A classifier of the text's form gives each document a probability of being
good.  The share of good documents on its host, and in its section of that
host, is evidence too, but sparse: such a share is drawn towards the one above
it (section, host, all hosts), the more so the fewer labels it rests on.  How
much is learned from how far hosts and sections really differ (hierarchical
empirical Bayes).  Both kinds of evidence add up as log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import logistic
from quarry.llm.storage import stored
from quarry.llm.words import hashed_rows, text_bytes
from quarry.operators.joins import lookup_join

BROADCAST_LIMIT = 32 * 1024 * 1024
BATCH_BYTES = 2 << 20

# Byte values counted together: capitals, small letters, digits, white space,
# sentence marks, other marks, bytes of non-ASCII characters.
_GROUPS = np.full(256, 5, np.int64)
for _group, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\x0b\f", b".,;:?'\"-")):
    _GROUPS[list(_bytes)] = _group
_GROUPS[128:] = 6


def describe(column: pa.Array) -> np.ndarray:
    """The form of each text: shares of kinds of characters, mean word length,
    how varied its words are, and its length."""
    data, bounds = text_bytes(column)
    out = np.zeros((len(column), 11))
    for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
        out[row, 1:8] = np.bincount(_GROUPS[data[a:b]], minlength=7) / max(b - a, 1)
    sizes = np.diff(bounds)
    for first, last, hashes, cuts in hashed_rows(column, BATCH_BYTES):
        words = np.diff(cuts)
        kinds = np.array([len(np.unique(hashes[a:b])) for a, b in zip(cuts, cuts[1:])])
        out[first:last, 8] = np.minimum(sizes[first:last] / np.maximum(words, 1), 50) / 10
        out[first:last, 9] = np.log1p(kinds) / np.log1p(np.maximum(words, 1))
        out[first:last, 10] = np.log1p(words) / 10
    out[:, 0] = 1
    return out


def fit_text(labelled: DataFrame, max_rows: int = 20_000) -> np.ndarray | None:
    """Weights of the text classifier from about ``max_rows`` of the rows
    with ``doc_id``, ``text`` and ``quality`` (0 or 1), drawn by a hash; None
    if there are no rows."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(describe(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], names=["form", "quality"])

    share = min(1.0, max_rows / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 30)) < int(share * (1 << 30))
    found = (labelled.where(drawn).select(F.col("text").cast("string"), F.col("quality").cast("double"))
             .mapInArrow(measure, "form array<double>, quality double").toArrow())
    if not found.num_rows:
        return None
    return logistic.fit(np.array(found.column("form").to_pylist()), found.column("quality").to_numpy(), 0.1)


def _strength(groups: DataFrame, good: str, n: str, mean: Column) -> float:
    """How many labels the share above is worth: large if the groups differ
    no more than chance makes them (method of moments)."""
    total, squares, spread, chance = groups.where(F.col(n) > 0).agg(
        F.sum(n), F.sum(F.col(n) * F.col(n)), F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - mean, 2)),
        F.sum(mean * (1 - mean))).first()
    if not total or not chance:
        return 1e6
    groups_n = total * total / squares
    between = (spread - chance * (1 - 1 / max(groups_n, 1))) / max(total - squares / total, 1e-9)
    typical = chance / max(groups.count(), 1)
    return float(min(max(typical / max(between, 1e-9) - 1, 1.0), 1e6))


def site_shares(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Expected share of good documents per section (``host``, ``path``) and
    per host, and overall, from rows with ``host``, ``path`` and ``quality``.
    Counts are summed per section first, so a host of any size is cheap."""
    paths = stored(labelled.groupBy("host", "path").agg(
        F.sum("quality").cast("double").alias("good"), F.count("quality").cast("double").alias("n")), "sections")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = ((good or 0.0) + 0.5) / ((n or 0.0) + 1)
    mean = F.lit(overall)
    weight = _strength(hosts, "host_good", "host_n", mean)
    hosts = stored(hosts.select("host", ((F.col("host_good") + mean * weight)
                                         / (F.col("host_n") + weight)).alias("host_share")), "hosts")
    paths = lookup_join(paths, hosts, ["host"], "inner", BROADCAST_LIMIT)
    weight = _strength(paths, "good", "n", F.col("host_share"))
    paths = stored(paths.select("host", "path", ((F.col("good") + F.col("host_share") * weight)
                                                 / (F.col("n") + weight)).alias("path_share")), "paths")
    return paths, hosts, overall


def score(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Quality of ``documents`` (``doc_id``, ``text``, ``host``, ``path``)
    learned from ``labels`` (``doc_id``, ``quality``; other values than 0 and
    1 are left out): ``text_score``, ``site_score`` and both combined as
    ``score``, all from 0 to 1.

    Nulls: a null host or path counts as one named by an empty text; a null
    text is judged like an empty one.  A site without labels has the share of
    its host or, without that, of all.  Without labels every score is 0.5.
    """
    documents = documents.select("doc_id", F.col("text").cast("string"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("host", "path")])
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    labelled = lookup_join(documents, labels, ["doc_id"], "inner", BROADCAST_LIMIT)
    weights = fit_text(labelled, max_rows)
    paths, hosts, overall = site_shares(labelled)
    if weights is None:
        overall, text_score = 0.5, lambda text: F.lit(0.5)
    else:
        text_score = F.arrow_udf(lambda text: pa.array(logistic.curve(describe(text) @ weights)),
                                 "double").asNondeterministic()
    rows = documents.select("doc_id", "host", "path", text_score("text").alias("text_score"))
    rows = lookup_join(rows, paths, ["host", "path"], "left", BROADCAST_LIMIT)
    rows = lookup_join(rows, hosts, ["host"], "left", BROADCAST_LIMIT)
    site = F.coalesce("path_share", "host_share", F.lit(overall))
    odds = lambda p: F.log(p / (1 - p))
    total = odds(F.col("text_score")) + odds(site) - odds(F.lit(overall))
    return rows.select("doc_id", "text_score", site.alias("site_score"), (1 / (1 + F.exp(-total))).alias("score"))
