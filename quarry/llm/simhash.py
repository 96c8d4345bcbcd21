"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Each document gets a 64-bit fingerprint of its word shingles, and each
distinct fingerprint a table of its bit distances to fixed reference
fingerprints (pivots).  By the triangle inequality two fingerprints within
``max_bits`` differ by at most ``max_bits`` in every distance, so comparing
the short tables discards most pairs before their bits are compared.

Only fingerprints that agree on whole bands of bits are compared at all: with
two bands more than ``max_bits`` at least two bands are equal in every linked
pair, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import binary_array, stored
from quarry.llm.words import LOWER, text_bytes
from quarry.operators.joins import lookup_join

PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, dtype=np.uint64)
TILE_ROWS = 4096                    # fingerprints of a block that meet in one task: twice as many
BROADCAST_LIMIT = 32 * 1024 * 1024


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of lower-cased text: a bit is set if it is set in over half of
    the shingles' XXH64 values (seed 42)."""
    from xxhash import xxh64_intdigest
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words)) - 1
    starts = (ends - lengths)[:len(words) - span].tolist()
    hashes = np.fromiter([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[span:].tolist())],
                         np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = (votes * 2 > len(hashes)).astype(np.uint64)
    return int((bits << np.arange(64, dtype=np.uint64)).sum(dtype=np.uint64))


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (as a signed long) of every row.

    Words are split at ASCII white space with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; one without words, or null,
    has fingerprint zero.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            found = np.fromiter((_fingerprint(LOWER[data[a:b]].tobytes(), shingle_words)
                                 for a, b in zip(bounds, bounds[1:])), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id bigint, fingerprint bigint"))


def _pivot_distances(distinct: DataFrame) -> DataFrame:
    """Add ``distances``: one byte per pivot."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            table = np.bitwise_count(own[:, None] ^ PIVOTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in table], pa.binary())],
                names=["fingerprint", "node", "distances"])

    return distinct.select("fingerprint", "node").mapInArrow(
        measure, "fingerprint bigint, node bigint, distances binary")


def _stars(prints: np.ndarray, table: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits``, one per fingerprint
    reached rather than one per pair."""
    links, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        root = nodes[queue[0]]
        while queue and len(rest):
            own = queue.pop()
            near = np.abs(table[rest, 0] - table[own, 0]) <= max_bits
            near[near] = (np.abs(table[rest[near]] - table[own]) <= max_bits).all(axis=1)
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[own]) <= max_bits
            reached = rest[near]
            links += [(root, nodes[other]) for other in reached]
            queue += reached.tolist()
            rest = rest[~near]
    return links


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between nodes of distinct fingerprints within
    ``max_bits``, enough to connect each group of near fingerprints."""
    bands = max_bits + 2
    cuts = [64 * i // bands for i in range(bands + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair)
             for pair in combinations(range(bands), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)])
    rows = distinct.select("fingerprint", "node", "distances", F.explode(keys).alias("block"))
    sizes = (distinct.select(F.explode(keys).alias("block")).groupBy("block")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = rows.join(sizes, "block")
    # A block beyond TILE_ROWS is cut into tiles; every two tiles meet somewhere.
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    rows = rows.withColumn("tiles", tiles).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint", F.lit(3)), F.col("tiles")).cast("int"))
    rows = rows.select("fingerprint", "node", "distances", "block", "tile",
                       F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    rows = rows.select("fingerprint", "node", "distances", F.xxhash64(
        "block", F.least("tile", "other"), F.greatest("tile", "other")).alias("meeting"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch, last in _with_last(batches):
            held = batch if held is None else pa.concat_batches([held, batch])
            meeting = held.column("meeting").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(meeting)) + 1
            whole = len(meeting) if last else (int(cuts[-1]) if len(cuts) else 0)
            if not whole:
                continue
            cuts = [0, *cuts[cuts < whole].tolist(), whole]
            prints = held.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = held.column("node").to_numpy(zero_copy_only=False)
            table = binary_array(held.column("distances").slice(0, whole), np.int8, len(PIVOTS))
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    found += _stars(prints[a:b], table[a:b], nodes[a:b], max_bits)
            held = held.slice(whole)
            if found:
                pairs = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                                 names=["a", "b"])

    return (rows.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    before = None
    for batch in batches:
        if before is not None:
            yield before, False
        before = batch
    if before is not None:
        yield before, True


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable over the
    links ``(a, b)``.

    Every round points each node's larger neighbours, then its smaller ones,
    at the smallest node it knows; the number of rounds grows with the
    logarithm of the longest path.  Each round is a table in the shared
    folder; only its row count and checksum reach the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row:
    fingerprints within ``max_bits`` are linked, and ``component_id`` is the
    smallest ``doc_id`` reachable over links, the own one included.

    Repeated rows have one fingerprint and so one component.  Rows with a null
    ``doc_id`` get the component of their fingerprint, or null if no other row
    has it; they pass on no links.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = stored(_pivot_distances(distinct.where("node is not null")), "pivot-distances")
    components = connected_components(_links(distinct, max_bits))
    classes = (distinct.select("fingerprint", "node").join(components, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    classes = stored(classes, "classes")
    return (lookup_join(prints, classes, ["fingerprint"], "left", BROADCAST_LIMIT)
            .select("doc_id", "fingerprint", "component_id"))
