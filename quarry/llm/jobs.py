"""Corpus jobs over a data folder.  Each takes ``(spark, data_dir)``, reads
``documents`` (and ``benchmark``, ``labels`` or ``pages``) from it and returns
one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, exact_dedup, language, mixing, quality, recurrent, sharding, simhash,
                        token_codes, toxicity, warc)
from quarry.operators.joins import lookup_join
from quarry.sources.files import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _remainder(divisor: int) -> Column:
    """Hash of the document id that splits labelled rows for training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat 13 or more consecutive words of a benchmark item,
    with the share of words concerned.  ``near_items`` lists the items whose
    rarest words stand together there, as in reworded copies."""
    return find_contamination(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"), reworded=True)


def find_contamination(documents: DataFrame, benchmark: DataFrame, reworded: bool = False) -> DataFrame:
    """Contamination of ``documents`` by ``benchmark`` items, with
    ``near_items`` if ``reworded`` copies are asked for."""
    index = decontamination.build_index(documents)
    near = decontamination.proximity_matches(index, benchmark) if reworded else None
    found = decontamination.contamination(index, decontamination.phrase_matches(index, benchmark), near=near)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        *(["near_items"] if reworded else []))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the
    labelled ones; ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = _remainder(5) == 0
    predict = language.predictor(language.fit(documents.where(~held_out)), spark)
    return (documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are within two bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list them from those files."""
    return encode_corpus(read_table(spark, data_dir, "documents"))


def encode_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents`` with the tokenizer in ``tokenizer_dir`` (by default
    the folder that TOKENIZER_DIR names) and list them from the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = token_codes.write_tokens(documents, os.path.join(folder, TOKENIZER), END_OF_DOCUMENT)
    return token_codes.read_documents(files)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    mixed = mixing.repetitions(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where("toxic is not null")
    held_out = _remainder(4) == 2
    labelled = lookup_join(documents, labels.where(~held_out).dropDuplicates(["doc_id"]), ["doc_id"], "inner",
                           toxicity.BROADCAST_LIMIT)
    scored = toxicity.score(toxicity.fit(labelled), documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    return archive_pages(read_table(spark, data_dir, "pages"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as web archives and list the records read back."""
    return warc.read_archives(warc.write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 24 shards of equal row counts, close in source,
    language and length, and list the rows read back."""
    return shard_corpus(read_table(spark, data_dir, "documents"))


def shard_corpus(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Write ``documents`` as shards and list the rows read back."""
    written = sharding.write_shards(documents, ["source", "lang", "n_chars"], shards)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its section
    there (the language), learned from four fifths of the labelled ones.
    ``kept`` marks documents more likely good than bad."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    held_out = _remainder(5) == 0
    scored = quality.score(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "text_score", "site_score", "score",
                         (F.col("score") >= 0.5).alias("kept"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a recurrent language model
    and under word frequencies, both learned from six sevenths of them;
    ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = _remainder(7) == 2
    model = recurrent.fit(documents.where(~held_out))
    return recurrent.score(model, documents).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
