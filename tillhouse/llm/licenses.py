"""License name and notice detection using a positional inverted index of rare words.

The index stores only each template's highest-IDF words in the corpus, with their positions. Each
index hit in a document implies a start offset for the template. Where two hits agree on the offset,
the candidate passage is verified against the template's key phrases and minimum word coverage.

A match may omit a limited number of words, and two more than that limit are indexed, so the index
causes no false negatives. Word frequencies affect only performance, and only passages containing a
rare word are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key_expr
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.words import ALPHANUMERIC_WORD_PATTERN
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.tables import create_literal_df
from tillhouse.workspace import stash

MIN_COVERAGE = 0.75

_MIN_MATCHING_WORDS = 2
# Words in an edited notice may shift by one position per this many template words.
_WORDS_PER_SHIFT = 6


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licenses detected in the text for each row.

    `n_base` counts base template matches, `first_word` and `last_word` are the start offsets of the
    first and last one (zero-based, null if there are none), and `base_labels` lists their labels.
    `labels` covers all templates; both lists are distinct, sorted and comma-separated. `score` is
    the highest fraction of a template's words matched, or 0 if there is no match.

    Case and ASCII punctuation are ignored, and texts are not truncated. Null text is treated as
    empty. Rows with null or duplicate ids are each scored on their own text, empty input returns no
    rows, and other columns are ignored.
    """
    tokenized_df = docs.select(
        row_key_expr().alias("doc"), _tokenize_column(F.col("text")).alias("words")
    )
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    known_words = F.array_intersect("words", F.lit(vocabulary).cast("array<string>"))
    doc_stats_df = stash(
        tokenized_df.select(
            "doc", F.size("words").alias("n_words"), known_words.alias("known")
        )
    )
    doc_freq_df = doc_stats_df.select(F.explode("known")).groupBy("col").count()

    postings_df = _build_inverted_index(
        docs.sparkSession, templates, dict(doc_freq_df.collect()), min_coverage
    )
    matches_df = _verify_passages(
        _find_candidate_passages(tokenized_df, postings_df), templates, min_coverage
    )

    base_start = F.when(F.col("is_base"), F.col("start").cast("long"))
    match_summary_df = matches_df.groupBy("doc").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.collect_set(F.when(F.col("is_base"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    return join_dimension(doc_stats_df, match_summary_df, "doc", "left").select(
        "doc.doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _build_inverted_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    doc_frequencies: Mapping[str, int],
    min_coverage: float,
) -> DataFrame:
    """Build postings for each template's highest-IDF (lowest document frequency) words."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _tokenize(template.text)
        size = len(words)
        max_missing = (
            size - math.ceil(min_coverage * size) if template.key_phrases else 0
        )
        max_shift = size // _WORDS_PER_SHIFT if template.key_phrases else 0
        positions_by_idf = sorted(
            range(size), key=lambda pos: doc_frequencies.get(words[pos], 0)
        )
        indexed_positions = positions_by_idf[: max_missing + _MIN_MATCHING_WORDS]
        min_hits = len(indexed_positions) - max_missing
        rows += [
            (words[pos], template_id, pos, size, max_shift, min_hits)
            for pos in indexed_positions
        ]
    schema = "word string, template int, place int, size int, slack int, needed int"
    return create_literal_df(spark, rows, schema)


def _find_candidate_passages(
    tokenized_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Return the `passage` around each template `start` offset that has enough index hits."""
    start, max_shift = F.col("start"), F.col("slack")
    left_padding = F.greatest(max_shift - start, F.lit(0))
    length = F.greatest(F.col("size") + 2 * max_shift - left_padding, F.lit(0))
    passage = F.concat(
        F.array_repeat(F.lit(""), left_padding),
        F.slice("words", start - max_shift + left_padding + 1, length),
    )
    group_cols = ["doc", "template", "slack", "needed"]
    hits_df = (
        tokenized_df.select("*", F.posexplode_outer("words").alias("at", "word"))
        .join(F.broadcast(postings_df), "word")
        .withColumn("start", F.col("at") - F.col("place"))
        .select(*group_cols, "start", passage.alias("passage"))
    )
    hit_counts_df = hits_df.groupBy(*group_cols, "start", "passage").count()
    # Scale the offsets so that all starts implied by one edited notice differ by at most 1.
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(start / (2 * max_shift + 0.5))
        .rangeBetween(-1, 1)
    )
    return hit_counts_df.withColumn("agreeing", F.sum("count").over(window)).filter(
        "agreeing >= needed"
    )


def _verify_passages(
    passages_df: DataFrame, templates: Sequence[LicenseTemplate], min_coverage: float
) -> DataFrame:
    """Keep passages that contain all key phrases and enough words near their expected positions."""
    rows = [
        (
            template_id,
            template.label,
            template.is_base,
            _tokenize(template.text),
            [
                f" {' '.join(_tokenize(phrase))} "
                for phrase in template.key_phrases or [template.text]
            ],
        )
        for template_id, template in enumerate(templates)
    ]
    schema = "template int, label string, is_base boolean, wording array<string>, phrases array<string>"
    templates_df = create_literal_df(passages_df.sparkSession, rows, schema)

    def is_near_position(word: Column, pos: Column) -> Column:
        return F.array_contains(
            F.slice("passage", pos + 1, 2 * F.col("slack") + 1), word
        )

    padded_text = F.concat_ws(" ", F.lit(""), "passage", F.lit(""))
    coverage = F.size(F.filter("wording", is_near_position)) / F.size("wording")
    return (
        passages_df.join(F.broadcast(templates_df), "template")
        .filter(F.forall("phrases", lambda phrase: padded_text.contains(phrase)))
        .withColumn("coverage", coverage)
        .filter(F.col("coverage") >= min_coverage)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, text.lower())


def _tokenize_column(text: Column) -> Column:
    # Replace the Kelvin sign, the only character besides A-Z that lowercasing converts to ASCII.
    sanitized = F.replace(
        F.coalesce(text, F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("�")
    )
    return F.regexp_extract_all(F.lower(sanitized), F.lit(ALPHANUMERIC_WORD_PATTERN), 0)
