"""The operators over a folder of tables, one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.audit import filter_interactions, with_failed_filters
from inkwell.llm.language import fit_language_model, with_language
from inkwell.llm.packing import pack_documents, read_ranks
from inkwell.llm.passages import without_repeated_passages
from inkwell.llm.periods import with_periodic_runs
from inkwell.llm.pieces import decode_pieces, encode_pieces, read_pieces
from inkwell.llm.quality import fit_text_classifier, with_site_quality
from inkwell.llm.rules import with_quality_rules
from inkwell.llm.sharding import shard_by_bytes
from inkwell.llm.simhash import near_duplicates
from inkwell.llm.vectors import near_vectors
from inkwell.llm.warc import archive, find_captures, read_records, url_key
from inkwell.llm.windows import concatenate_and_cut


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def byte_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"), byte_ranks(), with_ids=False)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest document that near copies lead to."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of at least 0.95."""
    return near_vectors(read(spark, folder, "embeddings"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return with_quality_rules(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document and a digest of those kept."""
    words = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")
    kept = without_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly the same number of bytes."""
    placed = shard_by_bytes(read(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by its text and its source, with languages as a source's paths."""
    docs = read(spark, folder, "documents")
    classifier = fit_text_classifier(docs, read(spark, folder, "labels"))
    return with_site_quality(docs.select("doc_id", "text", "source", "lang"), classifier).drop("text", "source", "lang")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that never saw a quarter of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the text that they decode to."""
    pieces, model = read_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(read(spark, folder, "documents"), pieces, model), model)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to web archives and looked up there by their URLs."""
    pages = read(spark, folder, "pages")
    archives, index = archive(pages)
    found = find_captures(pages.select(url_key(F.col("url")).alias("key")), index)
    return read_records(found, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in the windows of 2048 tokens that the whole corpus fills."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return concatenate_and_cut(read(spark, folder, "documents"), vocabulary, with_ids=False)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of every order of five filters does to the documents of each source, good and toxic ones too."""
    marks = (read(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    judged = with_failed_filters(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return filter_interactions(judged.join(marks, F.col("doc_id") == F.col("labelled id"), "left"), "source")


def run_report(docs: DataFrame) -> DataFrame:
    """For each of ``docs``, the number of its periodic runs, the longest one, and digests of all runs and of the
    text without their repetitions."""
    found = with_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"),
                    "longest.period", F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
