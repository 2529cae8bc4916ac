"""Corpus jobs over a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.scratch import run_dir
from ..sources.tables import read_table
from . import (benchmark_overlap, byte_bpe, extendible_shards, language_kernel, lexical_search, near_duplicates, packing, passage_quality,
               rule_votes, token_files, toxic_spans, warc_bundles, whitening)
from .samples import in_fold
from .stored import stored


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    model = language_kernel.learn_languages(documents.where(~held_out))
    found = language_kernel.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 4, 2)
    model = passage_quality.learn_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return _judged(passage_quality.score_quality(documents, model), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = toxic_spans.learn_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return _judged(toxic_spans.tag_documents(documents, model), held_out)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails two fixed limits, and whether the rules keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = rule_votes.judge(stored(rule_votes.measure_documents(documents), "measures"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_shards(spark: SparkSession, data_dir: str, limit: int = 64 << 20) -> DataFrame:
    """Write all documents to shards of at most ``limit`` bytes of text; every document's shard, from the files."""
    path = run_dir(spark, "shards")
    extendible_shards.write_shards(read_table(spark, data_dir, "documents"), path, limit)
    written = spark.read.parquet(path)
    return written.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def tokenizer_file(name: str) -> str:
    """Text of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents; every document's place, length and checksum, from the files."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles; every record's payload length, digest and type, from the bundles."""
    index = warc_bundles.archive_pages(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    return warc_bundles.read_records(index)


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give the digests of both."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(documents, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item that they hold."""
    return benchmark_overlap.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by four-word shingles; the smallest number of a group is kept."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), size=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding projected on the 32 leading directions of their covariance, one row for each direction."""
    vectors = whitening.usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fit = whitening.learn_whitening(vectors.select("embedding"), components=32)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v) / fit.total) for v in fit.variances])
    error = whitening.identity_error(vectors.select("embedding"), fit)
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    path = run_dir(spark, "lexical-index")
    lexical_search.build_index(read_table(spark, data_dir, "documents"), path)
    return lexical_search.search(read_table(spark, data_dir, "benchmark"), path, count=10)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048; every piece's place and checksum, from the stored sequences."""
    documents = read_table(spark, data_dir, "documents")
    pieces = stored(packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"), capacity=2048), "sequences")
    return pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    """Scores with the fold of each row and the decision at 0.7."""
    rest = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), *rest)
