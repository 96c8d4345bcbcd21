"""Mix the sources of a corpus to target weights by repeating documents.

Everything here is a DataFrame expression: sizes are summed per source, the
targets give a repetition rate per source, and each document is emitted
``floor(rate)`` times plus one copy more with the probability of the
fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.operators.joins import lookup_join
from quarry.operators.ranking import global_positions

WORD = r"[^\x20\x09-\x0D]+"


def source_sizes(sized: DataFrame) -> DataFrame:
    """Rows and summed ``size`` per source; a null source is one of its own,
    with ``named`` false."""
    return (sized.groupBy("named", "origin")
            .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents")))


def share_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Add ``target``: the size each source contributes to a mix as large as
    all sources together.

    Sources share the total by ``weight``.  A source stops at ``max_repeat``
    times its size and what it can't take is shared again among the others,
    until none is above its limit.
    """
    limit = F.col("source_size") * F.lit(max_repeat)
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    # `level` is the size per unit of weight; it only rises, so a source that
    # has reached its limit stays there.
    while True:
        capped = F.col("weight") * F.lit(level) >= limit
        taken, weight, now = sources.agg(
            F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))),
            F.count(F.when(capped, 1))).first()
        if now == full or not weight:
            break
        full, level = now, (total - (taken or 0.0)) / float(weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def source_rates(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                 max_repeat: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes in words, and the repetition ``rate`` of each
    source with its ``source_size`` and ``target``.

    Sources ordered by name, null last, get the ``weights`` in turn.
    """
    sized = stored(documents.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        *_source_key()), "document-sizes")
    sources = global_positions(source_sizes(sized), [F.desc("named"), F.col("origin")], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.element_at(
        turn, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
    rates = share_targets(sources, max_repeat).select(
        "named", "origin", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0).alias("rate"))
    return sized, stored(rates, "source-rates")


def _source_key():
    return (F.col("source").isNotNull().alias("named"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("origin"))


def _copies(seed: int):
    """floor(rate) copies, and one more with the probability of the fraction."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("rate")
    return (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")


def repetitions(documents: DataFrame, seed: int = 8, **shares) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` and ``copies``.

    A null text has size 0; documents without words are repeated like the
    others of their source, and a source without any words is not taken.
    Repeated rows with one id are taken equally often.  The same input gives
    the same copies on every run.
    """
    sized, rates = source_rates(documents, **shares)
    return (lookup_join(sized, rates, ["named", "origin"], "inner")
            .select("doc_id", "size", "source_size", "target", _copies(seed).alias("copies")))


def mix(documents: DataFrame, seed: int = 8, **shares) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as
    ``repetitions`` says, with all their columns unchanged."""
    _, rates = source_rates(documents, **shares)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    keyed = documents.select("doc_id", row, *_source_key())
    taken = (lookup_join(keyed, rates.select("named", "origin", "rate"), ["named", "origin"], "inner")
             .select("row", _copies(seed).alias("copies")).where("copies > 0"))
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
