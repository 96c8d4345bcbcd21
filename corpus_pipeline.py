"""Prepare a corpus for training: drop texts without a language, near
duplicates and benchmark passages, mix the sources, and write token files.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
it kept; ``run`` writes every stage's result as a table in the shared folder.
All stages but the last return the columns of ``docs``, whatever their names;
an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import jobs, language, mixing, simhash
from quarry.llm.storage import stored, unused_name
from quarry.operators.joins import lookup_join
from quarry.sources.files import read_table

ROW_BITS = 33   # of a row key, for the place in the file; the rest numbers the files


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str,
                      languages: Sequence[str] | None = None) -> DataFrame:
    """Keep documents in a known language, or only those in ``languages``, and
    set ``lang`` to the one their text is written in.

    The languages are learned from the documents that name theirs.  Null texts
    and texts without a letter have none and go.
    """
    predict = language.predictor(language.fit(docs), spark)
    name = unused_name(docs, "found")
    found = docs.withColumn(name, predict("text")["lang_pred"]).where(F.col(name) != language.UNKNOWN)
    if languages is not None:
        found = found.where(F.col(name).isin(*languages))
    return found.withColumn("lang", F.col(name)).select(*[F.col(f"`{c}`") for c in docs.columns])


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and that column's name.

    The number is made of the row's file and its place there, so it is the
    same each time the table is read.  Rows that don't come straight from
    Parquet files are written first.
    """
    def places(table: DataFrame) -> DataFrame:
        source = table.metadataColumn("_metadata")
        return table.select("*", source["file_path"].alias(path), source["row_index"].alias(key))

    path, key = unused_name(docs, "row_file"), unused_name(docs, "row_key")
    try:
        placed = places(docs)
    except AnalysisException:
        placed = places(stored(docs, "keyed-documents"))
    number = unused_name(docs, "file_number")
    files = stored(placed.select(path).distinct()
                   .withColumn(number, F.row_number().over(Window.orderBy(path))), "document-files")
    keyed = lookup_join(placed, files, [path], "inner", simhash.BROADCAST_LIMIT)
    return keyed.withColumn(key, F.shiftleft(F.col(number).cast("bigint"), ROW_BITS) + F.col(key)).drop(path, number), key


def _texts(keyed: DataFrame, key: str) -> DataFrame:
    return keyed.select(F.col(key).alias("doc_id"), "text")


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not among the ``doc_id`` of ``dropped``."""
    dropped = stored(dropped.select(F.col("doc_id").alias(key)), "dropped-rows")
    return lookup_join(keyed, dropped, [key], "left_anti", simhash.BROADCAST_LIMIT).drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the first in the table, of each group of documents
    whose SimHash fingerprints are within two bits.  Ids play no part: they
    may be null or repeated."""
    keyed, key = _with_row_key(docs)
    found = simhash.near_duplicates(_texts(keyed, key), shingle_words=3, max_bits=2)
    return _without(keyed, key, found.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text, word for
    word.  Reworded copies stay: rare words that stand together are a hint to
    look at, not enough to drop a document."""
    keyed, key = _with_row_key(docs)
    found = jobs.find_contamination(_texts(keyed, key), read_table(spark, data_dir, "benchmark"))
    return _without(keyed, key, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents from them."""
    return jobs.encode_corpus(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
