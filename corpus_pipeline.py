"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, tokenize.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
input schema, including extra columns of any name. In every stage, texts are processed without
truncation, a null id is treated as a valid id, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_corpus, tokenizer_path
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import drop_unidentified, fit_language_model
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pieces import encode_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import PIECE_MODEL, with_digests
from tillhouse.workspace import stash


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a language model fitted on the labelled rows cannot confidently classify.

    Texts that tie between languages, are null or contain no letters are dropped. If there are no
    labelled rows, all rows are dropped. Rows with a null `lang` are classified by their text like
    any other row. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped, and values exactly at a threshold pass. A null language or
    source forms its own group. Duplicate rows are kept or dropped together, and are counted once
    when computing the thresholds.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% five-word shingle similarity), keeping the smallest id per group.

    The threshold is inclusive, and null ids sort last. Null and empty texts never match other
    documents and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from `sf_dir`.

    Null and empty texts are kept, and an empty benchmark drops nothing. A score exactly at the
    threshold counts as contaminated. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, with digests of the ids and of the decoded text.

    Null and empty texts encode to only the BOS and EOS ids. Duplicate rows are each encoded.
    """
    return with_digests(
        encode_documents(docs, tokenizer_path(PIECE_MODEL), decode=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, writing each result to shared storage as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
