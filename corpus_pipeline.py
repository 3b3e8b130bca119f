"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Its result is written to shared storage and read
again, so a lost executor or a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.language import fit_language_model, with_language
from inkwell.llm.packing import pack_documents
from inkwell.llm.passages import without_repeated_passages
from inkwell.llm.quality import fit_text_classifier, with_site_quality
from inkwell.llm.queries import byte_ranks, read
from inkwell.llm.simhash import near_duplicates
from inkwell.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; it is fitted on the labelled ones."""
    classifier = fit_text_classifier(docs, read(spark, sf_dir, "labels"))
    return with_site_quality(docs, classifier).filter("quality_kept").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty.

    If no document has a language to learn from, all texts with a letter stay.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return with_language(docs, model).filter("lang_accepted").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are compared one by one, whatever their ids: of rows that repeat an id and its text one
    stays, and rows that share an id but no text are judged apart. Rows with a null id are
    nobody's copy and all stay.
    """
    known = F.col("doc_id").isNotNull()
    rows = staged(docs.withColumn("row number", F.when(known, F.monotonically_increasing_id())), "rows")
    found = near_duplicates(rows, "row number").join(rows.filter(known).select("row number", "doc_id"), "row number")
    first = (found.groupBy("component_id").agg(F.min(F.struct("doc_id", "fingerprint", "row number")).alias("first"))
             .select(F.col("first")["row number"].alias("row number")))
    return rows.join(first, "row number", "left_semi").unionByName(rows.filter(~known)).select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier one holds."""
    return (without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 1024."""
    return pack_documents(docs, byte_ranks())


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", known_languages),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", new_passages),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
