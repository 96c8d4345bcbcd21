"""Exact deduplication with composable polynomial fingerprints.

A text's fingerprint is a polynomial of its bytes modulo two primes.  The
fingerprints of two neighbouring pieces combine into that of the whole by
shifting the first by the length of the second, so the pieces of a huge
document are hashed by different tasks.  Texts with equal fingerprints are
compared piece by piece before they count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import text_bytes
from quarry.operators.joins import lookup_join

PRIMES = (2147483647, 2147483629)
BASES = (1048583, 1299721)
HASH_BYTES = 1 << 15                # bytes hashed in one step; keeps sums within 64 bits
PIECE_BYTES = 1 << 20               # pieces in which texts are compared and huge ones hashed
GROUP_ROWS = 2000                   # copies compared with one copy of their representative
BROADCAST_LIMIT = 32 * 1024 * 1024
KEY = ["h0", "h1", "n_bytes"]


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int,
            primes: tuple[int, int] = PRIMES) -> tuple[int, int]:
    """Fingerprint of two neighbouring pieces from theirs."""
    return tuple((a * pow(base, right_bytes, prime) + b) % prime
                 for a, b, base, prime in zip(left, right, BASES, primes))


def fingerprint(data: np.ndarray, primes: tuple[int, int] = PRIMES) -> tuple[int, int]:
    """Fingerprint of bytes (a uint8 array)."""
    whole = (0, 0)
    for first in range(0, len(data), HASH_BYTES):
        piece = data[first:first + HASH_BYTES].astype(np.int64) + 1
        own = tuple(int(piece @ table[-len(piece):]) % prime
                    for table, prime in zip(_powers(primes), primes))
        whole = combine(whole, own, len(piece), primes) if first else own
    return whole


_tables: dict[tuple[int, int], list[np.ndarray]] = {}


def _powers(primes: tuple[int, int]) -> list[np.ndarray]:
    """Descending powers of the bases, the last being 1."""
    if primes not in _tables:
        tables = []
        for base, prime in zip(BASES, primes):
            power, table = 1, np.empty(HASH_BYTES, np.int64)
            for place in range(HASH_BYTES - 1, -1, -1):
                table[place] = power
                power = power * base % prime
            tables.append(table)
        _tables[primes] = tables
    return _tables[primes]


def _hashed(primes: tuple[int, int]):
    """Column function: text or binary -> struct of both hashes.  Marked as
    non-deterministic so that the optimiser never copies the call."""
    def score(column: pa.Array) -> pa.Array:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            column = column.cast(pa.large_binary()).view(pa.large_string())
        data, bounds = text_bytes(column)
        found = np.array([fingerprint(data[a:b], primes) for a, b in zip(bounds, bounds[1:])],
                         np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["h0", "h1"])

    return F.arrow_udf(score, "struct<h0:bigint,h1:bigint>").asNondeterministic()


def _pieces(size: str, piece_bytes: int):
    """The binary column ``body`` as an array of pieces; one for an empty body."""
    last = F.greatest(F.ceil(F.col(size) / piece_bytes).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(F.col("body"), i * piece_bytes + 1, F.lit(piece_bytes)))


def _bodies(documents: DataFrame) -> DataFrame:
    body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("body")
    return documents.select(F.col("doc_id").cast("bigint"), body).select(
        "doc_id", "body", F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("text_sha256"))


def fingerprinted(documents: DataFrame, primes: tuple[int, int] = PRIMES,
                  piece_bytes: int = PIECE_BYTES, huge_bytes: int = 64 * PIECE_BYTES) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``n_bytes`` and the fingerprint ``h0``,
    ``h1`` of every row; a null text counts as empty.  Texts over
    ``huge_bytes`` are hashed in pieces by many tasks, whose fingerprints are
    then combined in order."""
    hashed = _hashed(primes)
    rows = _bodies(documents)
    usual = (rows.where(F.col("n_bytes") <= huge_bytes)
             .select("doc_id", "text_sha256", "n_bytes", hashed("body").alias("h")))
    huge = rows.where(F.col("n_bytes") > huge_bytes)
    pieces = (huge.select("text_sha256", F.posexplode(_pieces("n_bytes", piece_bytes)).alias("pos", "body"))
              .dropDuplicates(["text_sha256", "pos"]))

    def whole(pieces) -> tuple[int, int]:
        out = (0, 0)
        for _, size, h in sorted(pieces):
            out = combine(out, tuple(h), size, primes)
        return out

    combined = (pieces.select("text_sha256", F.struct(
        "pos", F.octet_length("body").alias("size"), hashed("body").alias("h")).alias("piece"))
        .groupBy("text_sha256").agg(F.collect_list("piece").alias("pieces"))
        .select("text_sha256", F.udf(whole, "struct<h0:bigint,h1:bigint>")("pieces").alias("h")))
    huge = huge.select("doc_id", "text_sha256", "n_bytes").join(combined, "text_sha256")
    return usual.unionByName(huge).select("doc_id", "text_sha256", "n_bytes", "h.*")


def colliding(documents: DataFrame, prints: DataFrame, groups: DataFrame,
              piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Fingerprints that different texts share.  Every text of a group is
    compared, piece by piece, with the text of the row that stays; a large
    group gets several copies of that text, one per ``GROUP_ROWS`` members."""
    members = lookup_join(prints.select("text_sha256", *KEY), groups, KEY, "inner", BROADCAST_LIMIT)
    members = stored(members.distinct(), "copied-texts").drop("n_bytes")
    lots = F.ceil(F.col("group_size") / GROUP_ROWS).cast("int")
    pieces = (lookup_join(_bodies(documents), members, ["text_sha256"], "inner", BROADCAST_LIMIT)
              .select("doc_id", "keep_id", "h0", "h1", "n_bytes", lots.alias("lots"),
                      F.posexplode(_pieces("n_bytes", piece_bytes)).alias("pos", "body")))
    models = (pieces.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates([*KEY, "pos"])
              .select(*KEY, "pos", F.col("body").alias("model"),
                      F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot")))
    lot = F.pmod(F.xxhash64("doc_id"), F.col("lots")).cast("int")
    return (pieces.select(*KEY, "pos", "body", lot.alias("lot")).join(models, [*KEY, "pos", "lot"])
            .where("body <> model").select(*KEY).distinct())


def exact_duplicates(documents: DataFrame, primes: tuple[int, int] = PRIMES,
                     piece_bytes: int = PIECE_BYTES, huge_bytes: int = 64 * PIECE_BYTES) -> DataFrame:
    """One row per document with its group of identical texts: ``doc_id``,
    ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``.

    A null text equals an empty one.  Rows that repeat an id together with
    its text are the same document and marked alike.  A row with a null id is
    kept only where no row of its group has an id.
    """
    def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
        return stored(rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))
                      .where("group_size > 1"), "equal-texts")

    prints = stored(fingerprinted(documents, primes, piece_bytes, huge_bytes), "text-fingerprints")
    groups, keys = grouped(prints, KEY), KEY
    shared = stored(colliding(documents, prints, groups, piece_bytes), "colliding-fingerprints")
    if not shared.isEmpty():
        # Different texts under one fingerprint are told apart by their digest.
        prints = (lookup_join(prints, shared.withColumn("shared", F.lit(True)), KEY, "left", BROADCAST_LIMIT)
                  .withColumn("digest", F.when(F.col("shared"), F.col("text_sha256")).otherwise("")))
        keys = [*KEY, "digest"]
        groups = grouped(prints, keys)
    return (lookup_join(prints, groups, keys, "left", BROADCAST_LIMIT)
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))
