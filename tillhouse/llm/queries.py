"""Queries that take a Spark session and a data directory and apply the operators to its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_corpus, tokenizer_path
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_training import fit_content_model
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillhouse.llm.pieces import encode_documents
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.token_counts import ByteVocabulary, count_tokens, lines
from tillhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from tillhouse.sources.tables import create_literal_df

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 16
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    return judge_quality(read_corpus(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third held out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes."""
    return scan_licenses(read_corpus(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    rules_df = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules_df)


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and attribute them to its lines."""
    vocabulary = ByteVocabulary.read(tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_corpus(spark, data_dir), lines("text"), vocabulary)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_documents(read_corpus(spark, data_dir), model_path, decode=True)
    return with_digests(encoded_df).drop("ids")


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the `ids` and `decoded` columns, then drop `decoded`."""
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")}
    return encoded_df.withColumns(digests).drop("decoded")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its position."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a block classifier trained on the same pages."""
    pages_df = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_content_model(pages_df))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of equal row count, stratified by source.

    `size` is the text's byte length plus a separator and `text_crc32` is its checksum; null text is
    treated as empty. Shards are balanced by `rows` and fully reassigned when the shard count
    changes, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    metadata_df = read_corpus(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(metadata_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
