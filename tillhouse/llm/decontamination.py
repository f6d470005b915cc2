"""Detect benchmark contamination in training text, including edited or reworded copies.

Uses seed-and-extend, as in sequence search. The rarer word pairs of each benchmark item (the seeds)
are joined to the word pairs of the documents, and passages with enough seed hits are aligned to the
item with Smith-Waterman. A pair is two words that are adjacent or separated by one word.

Seeding introduces no false negatives. Two edits cancel out one matching word, so after its first
word an alignment's score only grows through pairs that occur in both texts. A passage is pruned
only if its seed hits plus all non-seed pairs score below the item's threshold.

Rarity is measured within the benchmark and affects only performance, not results. The benchmark can
be any size: only a bounded-size Bloom filter is broadcast, and it prefilters the documents' pairs
before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.alignment import GAP, MATCH, MISMATCH, Alignment, align
from tillhouse.llm.corpus import row_key_expr, drop_rows_by_key
from tillhouse.llm.tasks import make_batch_udf, make_text_udf
from tillhouse.llm.words import ALPHANUMERIC_WORD_PATTERN, HashLists, hash_words, mix64
from tillhouse.operators.joins import join_dimension, materialize_with_join_hint
from tillhouse.workspace import stash

# Maximum score a pair can contribute, keyed by the distance between its two words.
_PAIR_SCORES = {1: MATCH, 2: MATCH + max(MISMATCH, GAP)}
# An item's most frequent pairs are excluded from its seeds, up to this fraction of its threshold.
# Higher values mean fewer rows in the join but more alignments; the result is the same.
_MAX_UNSEEDED_SHARE = 0.6

# Non-ASCII whitespace and punctuation, or a character from a script written without spaces.
_WORD_BREAK_PATTERN = r"[\u00A0-\u00BF\u2000-\u206F\u3000-\u303F\uFF00-\uFF0F]|([\u3040-\u30FF\u3400-\u9FFF])"

_MAX_FILTER_BLOCKS = 1 << 21
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
_ALIGNMENT_TYPE = pa.struct(dict.fromkeys(Alignment._fields, pa.int64()))


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a passage matches a benchmark item.

    An alignment scores +1 per matching word and -1/2 per substitution, insertion or deletion. A
    match must score `min_share` of the item's word count, with that threshold floored at
    `weakest_words` (or the item's length, if shorter) and capped at `sure_words`. Items with fewer
    than `min_item_words` words are skipped because they can match by chance.
    """

    min_share: float = 0.4
    weakest_words: int = 8
    sure_words: int = 13
    min_item_words: int = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    The output columns are `doc_id`, `item_id`, `similarity` (1 for a complete, exact match), and
    the `first_word` (zero-based) and `n_words` of the best match. Ties go to the earliest match.
    Uncontaminated documents produce no rows.

    Matching ignores case and punctuation, treats each Chinese or Japanese character as a word, and
    never truncates texts. Null and empty texts match nothing. Null ids are passed through, and
    duplicate rows in either input are reported once. If either input is empty, so is the result.
    Other columns are ignored.
    """
    item_ids = benchmark.select(_item_key(), "item_id").distinct()
    return join_dimension(
        _find_benchmark_matches(docs, benchmark, rules), item_ids, "item"
    ).select("doc.doc_id", "item_id", "similarity", "first_word", "n_words")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents that `find_contamination` reports, leaving all columns unchanged."""
    return drop_rows_by_key(
        docs, _find_benchmark_matches(docs, benchmark, rules).select("doc")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    spark = docs.sparkSession
    words_udf = make_text_udf(
        spark, lambda texts: _hash_alphanumeric_words(texts).to_arrow(), "array<bigint>"
    )
    pairs_udf = make_text_udf(
        spark, lambda texts: _hash_word_pairs(texts).to_arrow(), "array<bigint>"
    )
    items = stash(
        benchmark.select("text")
        .distinct()
        .select(
            _item_key(),
            words_udf(_normalized_text()).alias("wording"),
            pairs_udf(_normalized_text()).alias("pairs"),
        )
    ).filter(F.size("wording") >= rules.min_item_words)

    texts = docs.select(row_key_expr().alias("doc"), "text")
    candidate_spans = _find_candidate_spans(
        texts, materialize_with_join_hint(_select_rare_seeds(items, rules))
    )
    # Materialize the passages: slicing and aligning in one stage needs two Python workers per task.
    passages = stash(
        texts.join(materialize_with_join_hint(candidate_spans), "doc")
        .select("doc", "places", words_udf(_normalized_text()).alias("words"))
        .select("doc", "words", F.inline("places"))
        .selectExpr(
            "doc", "item", "offset", "slice(words, offset + 1, length) AS passage"
        )
    )
    return _select_best_alignments(
        join_dimension(passages, items.select("item", "wording"), "item"), rules
    )


def _select_rare_seeds(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Select each item's rarer pairs as seeds, with the `score` that each `seed` can contribute.

    Any match of the `item` scores at least `demand` from its seeds and is at most `span` words long.
    """
    item_window = Window.partitionBy("item")
    order_cols = ("bits", "place", "score")
    # An alignment uses only one of the pairs that start at a given word, so avoid double counting.
    prev_score = F.lag("score", 1, 0).over(
        Window.partitionBy("item", "place").orderBy(*order_cols)
    )
    min_score = _min_alignment_score(rules)
    is_common = F.col("so_far") <= _MAX_UNSEEDED_SHARE * (min_score - MATCH)
    return (
        _extract_item_pairs(items)
        .withColumn("added", F.greatest(F.col("score") - prev_score, F.lit(0)))
        .withColumn("so_far", F.sum("added").over(item_window.orderBy(*order_cols)))
        .withColumn(
            "unseeded",
            F.sum(F.when(is_common, F.col("added")).otherwise(0)).over(item_window),
        )
        .filter(~is_common)
        .groupBy(
            "seed",
            "item",
            (min_score - MATCH - F.col("unseeded")).alias("demand"),
            (F.col("size") + F.floor((MATCH * F.col("size") - min_score) / -GAP)).alias(
                "span"
            ),
        )
        .agg(F.max("score").alias("score"))
    )


def _extract_item_pairs(items: DataFrame) -> DataFrame:
    """Explode each `item` of `size` words into one row per word pair.

    Each row has the pair's position (`place`), hash (`seed`), `score` and self-information (`bits`).
    """
    pairs_per_word = len(_PAIR_SCORES)
    words = items.select(
        "item", "pairs", F.size("wording").alias("size"), F.posexplode("wording")
    ).toDF("item", "pairs", "size", "place", "word")
    words = words.withColumn(
        "pairs", F.slice("pairs", pairs_per_word * F.col("place") + 1, pairs_per_word)
    )
    word_information = words.groupBy("word").agg(
        F.log2(words.count() / F.count("*")).alias("bits")
    )

    position_window = Window.partitionBy("item").orderBy("place")
    pair_structs = (
        F.struct(
            F.col("pairs")[distance - 1].alias("seed"),
            F.lit(score).alias("score"),
            (F.col("bits") + F.lead("bits", distance).over(position_window)).alias(
                "bits"
            ),
        )
        for distance, score in _PAIR_SCORES.items()
    )
    return (
        join_dimension(words, word_information, "word")
        .withColumn("pairs", F.array(*pair_structs))
        .select("item", "size", "place", F.inline("pairs"))
        .filter("bits IS NOT NULL")
    )


def _find_candidate_spans(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `doc`'s candidate spans to align, as `places` (item, word offset and length)."""
    hits = texts.select("doc", F.inline(_bloom_filter_seeds(seeds)))
    # Windows are 2 * span words long with a stride of span, so every match fits entirely in one.
    span = F.col("span")
    last_window_idx = F.floor(F.col("at") / span)
    candidate = F.struct(
        "item",
        (F.col("stretch") * span).cast("int").alias("offset"),
        (2 * span).cast("int").alias("length"),
    )
    return (
        hits.join(seeds, "seed")
        .withColumn("stretch", F.explode(F.array(last_window_idx - 1, last_window_idx)))
        .filter("stretch >= 0")
        .groupBy("doc", "item", "demand", "span", "stretch")
        .agg(F.sum(F.least("score", "score_in_doc")).alias("seeded"))
        .filter("seeded >= demand")
        .groupBy("doc")
        .agg(F.collect_list(candidate).alias("places"))
    )


def _bloom_filter_seeds(seeds: DataFrame) -> Column:
    """Return the pairs in `text` that pass a blocked Bloom filter of seeds, with position and score."""
    spark = seeds.sparkSession
    num_blocks = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_BLOCKS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BLOOM_BIT_SHIFTS
    )
    block_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(num_blocks - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_blocks = spark.sparkContext.broadcast(blocks)

    def filter_pairs(texts: pa.Array) -> pa.Array:
        pairs = _hash_word_pairs(texts)
        hashes = pairs.values.view(np.int64)
        hit_idx = np.arange(len(hashes))
        for shift in _BLOOM_BIT_SHIFTS:
            candidates = hashes[hit_idx]
            hit_idx = hit_idx[
                broadcast_blocks.value[candidates & num_blocks - 1]
                >> (candidates >> shift & 63)
                & 1
                == 1
            ]
        offsets = np.searchsorted(hit_idx, pairs.offsets)
        scores = np.array(list(_PAIR_SCORES.values()))
        positions, score_idx = divmod(
            hit_idx - np.repeat(pairs.offsets[:-1], np.diff(offsets)), len(scores)
        )
        columns = [hashes[hit_idx], positions, scores[score_idx]]
        hits = pa.StructArray.from_arrays(columns, ["seed", "at", "score_in_doc"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hits)

    result_type = "array<struct<seed: bigint, at: bigint, score_in_doc: bigint>>"
    return make_text_udf(spark, filter_pairs, result_type)(_normalized_text())


def _select_best_alignments(
    passages: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Align each `passage` to its item's `wording` and keep the best match per document and item.

    Matches that score below the item's threshold are dropped.
    """
    result_type = "score bigint, start bigint, end bigint"
    alignment = make_batch_udf(passages.sparkSession, _align_batch, result_type)(
        "wording", "passage"
    )
    scored = passages.withColumns({"found": alignment, "size": F.size("wording")})
    sort_key = F.struct(
        (-F.col("found.score") / MATCH).alias("loss"),
        (F.col("offset") + F.col("found.start")).alias("first_word"),
        (F.col("found.end") - F.col("found.start")).alias("n_words"),
    )
    best_matches = scored.groupBy("doc", "item", "size").agg(
        F.min(sort_key).alias("best")
    )
    score_in_words = -F.col("best.loss")
    item_size = F.col("size")
    return best_matches.filter(
        MATCH * score_in_words >= _min_alignment_score(rules)
    ).select(
        "doc",
        "item",
        (score_in_words / item_size).alias("similarity"),
        "best.first_word",
        "best.n_words",
    )


def _min_alignment_score(rules: ContaminationRules) -> Column:
    """Return the minimum alignment score required to match an item of `size` words."""
    min_words = F.greatest(rules.min_share * F.col("size"), F.lit(rules.weakest_words))
    return F.ceil(MATCH * F.least(min_words, "size", F.lit(rules.sure_words)))


def _align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = zip(
        items.to_numpy(zero_copy_only=False), passages.to_numpy(zero_copy_only=False)
    )
    return pa.array(
        [tuple(align(item, passage)) for item, passage in pairs], _ALIGNMENT_TYPE
    )


def _item_key() -> Column:
    return F.xxhash64("text").alias("item")


def _normalized_text() -> Column:
    """Uppercase `text` and space-separate its words. Lowercasing would not equate ß with SS."""
    return F.regexp_replace(F.upper("text"), _WORD_BREAK_PATTERN, " $1 ")


def _hash_alphanumeric_words(texts: pa.Array) -> HashLists:
    return hash_words(texts, ALPHANUMERIC_WORD_PATTERN)


def _hash_word_pairs(texts: pa.Array) -> HashLists:
    """Hash the pairs that start at each word, ordered by distance. Texts are zero-padded at the end."""
    words = _hash_alphanumeric_words(texts)
    words_remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(
        len(words.values)
    )
    first_word_hashes = mix64(words.values)
    pairs = [
        first_word_hashes
        + np.roll(words.values, -distance) * (words_remaining > distance)
        for distance in _PAIR_SCORES
    ]
    return HashLists(np.stack(pairs, axis=1).ravel(), len(pairs) * words.offsets)
