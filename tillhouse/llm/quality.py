"""Quality filtering with outlier thresholds fitted per language and source from quantile sketches.

A fixed cutoff tuned for English news would reject German text, which has longer words, or a
symbol-heavy forum. Instead, a document is dropped if it is an outlier within its own language and
source. Thresholds are distances from the median rather than percentiles, so a clean source loses
no documents. Only built-in Spark functions are used, and scoring never shuffles the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key_expr, drop_rows_by_key
from tillhouse.llm.words import NON_WHITESPACE_WORD_PATTERN
from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import stash

GROUP = ("lang", "source")
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 3

_SALTS_PER_GROUP = 32


@dataclass(frozen=True)
class QualitySignal:
    """A text quality metric. Values within `tolerance` of the median are never outliers."""

    name: str
    expression: str
    tolerance: float
    has_floor: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 2.5, has_floor=True),
    QualitySignal("symbol_share", "n_symbols / word_chars", 0.04),
    QualitySignal("non_letter_share", "n_non_letters / word_chars", 0.25),
    QualitySignal("capital_share", "n_capitals / word_chars", 0.25),
    QualitySignal("duplicate_line_share", "n_dup_lines / n_lines", 0.5),
    QualitySignal("repeat_word_share", "n_repeat_words / n_words", 0.4),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    The base rules are `min_words` and `max_repeat_percent`. A signal's threshold is `spreads` times
    its spread from the median. A group with fewer than `min_documents` distinct texts falls back to
    the language thresholds, then to the corpus thresholds. `sketch_size` sets the accuracy of the
    KLL sketches: they are exact up to that many texts, with about 0.1% rank error beyond that.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 8.0
    min_documents: int = 30
    sketch_size: int = 2048


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, the `BASE_COUNTS`, `base_failed`, `kept` and `broken_rules` for each row.

    `broken_rules` is a comma-separated list of the signals outside their inclusive thresholds. Null
    or empty text has no words and fails the base rules; long text is not truncated. A null language
    or source forms its own group. Duplicate rows each get a result, but count once when fitting
    thresholds. If the corpus is too small to fit any thresholds, only the base rules apply. Empty
    input returns no rows. Other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc.doc_id", *BASE_COUNTS, "base_failed", "kept", "broken_rules"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with all columns unchanged."""
    return drop_rows_by_key(
        docs, _apply_quality_rules(docs, rules).filter("NOT kept").select("doc"), *GROUP
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's key (`doc`), language, source and the counts used to compute signals."""
    text, words = F.col("text"), F.col("words")

    def count_chars(pattern: str) -> Column:
        return F.length("marks") - F.length(
            F.regexp_replace("marks", f"{pattern}+", "")
        )

    tokenized_df = docs.select(
        row_key_expr(*GROUP).alias("doc"),
        *GROUP,
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(NON_WHITESPACE_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"),
                lambda line: line.rlike(NON_WHITESPACE_WORD_PATTERN),
            ),
            # Most characters are in no counted class, so strip them up front to scan them only once.
            "marks": F.regexp_replace(text, "[a-z ]+", ""),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_non_letters": count_chars(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated"),
    }
    return _with_repeated_positions(tokenized_df).select(
        "doc",
        *GROUP,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fit_thresholds(signals_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit `limits` per group (`level` 0), language (1) and corpus (3), given enough documents.

    Rows are sketched once, per salted group. These sketches are merged per group, salted again for
    the coarser levels, and then merged per level. This keeps the partial sketches of a large group,
    a language or the corpus from all being merged in a single task.
    """
    signal_names = [signal.name for signal in rules.signals]
    salt = (F.spark_partition_id() % _SALTS_PER_GROUP).alias("share")
    sketch_aggs = [
        F.kll_sketch_agg_double(name, rules.sketch_size).alias(name)
        for name in signal_names
    ]
    merge_aggs = [
        F.kll_merge_agg_double(name, rules.sketch_size).alias(name)
        for name in signal_names
    ]
    rollup_aggs = [F.sum("documents").alias("documents"), *merge_aggs]
    grouping_sets = [["share", *keys] for keys in (GROUP, GROUP[:1], ())]
    sketches_df = (
        signals_df.select("*", salt)
        .groupBy(*GROUP, "share")
        .agg(F.count("*").alias("documents"), *sketch_aggs)
        .groupBy(*GROUP)
        .agg(*rollup_aggs)
        .select("*", salt)
        .groupingSets(grouping_sets, "share", *GROUP)
        .agg(F.grouping_id().alias("level"), *rollup_aggs)
        .groupBy("level", *GROUP)
        .agg(*rollup_aggs)
    )
    thresholds = (
        _outlier_threshold(signal, rules.spreads).alias(signal.name)
        for signal in rules.signals
    )
    return sketches_df.filter(F.col("documents") >= rules.min_documents).select(
        "level", *GROUP, F.struct(*thresholds).alias("limits")
    )


def _outlier_threshold(signal: QualitySignal, spread_multiplier: float) -> Column:
    """Return a signal's `floor` and `ceiling` as a struct.

    The spread is the distance from the median to the nearer quartile, because low-quality text
    skews only one side of the distribution.
    """
    q1, median, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(rank))
        for rank in (0.25, 0.5, 0.75)
    )
    margin = F.greatest(
        spread_multiplier * F.least(median - q1, q3 - median), F.lit(signal.tolerance)
    )
    floor = median - margin if signal.has_floor else F.lit(float("-inf"))
    return F.struct(floor.alias("floor"), (median + margin).alias("ceiling"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    signal_exprs = {
        signal.name: F.when(n_words > 0, F.expr(signal.expression).cast("double"))
        for signal in rules.signals
    }
    signals_df = stash(compute_text_stats(docs)).withColumns(
        {"base_failed": (n_words < rules.min_words) | too_repetitive, **signal_exprs}
    )
    # Deduplicate before fitting so that one heavily duplicated text cannot dominate the thresholds.
    eligible_df = signals_df.filter("n_words > 0 AND NOT base_failed").select(
        *GROUP, "doc.hash", *signal_exprs
    )
    joined_df = _join_thresholds(
        signals_df, stash(fit_thresholds(eligible_df.distinct(), rules))
    )

    def flag_violation(name: str) -> Column:
        bounds = F.col("limits")[name]
        return F.when(~F.col(name).between(bounds["floor"], bounds["ceiling"]), name)

    violations = F.concat_ws(",", *map(flag_violation, signal_exprs))
    passes_rules = ~F.col("base_failed") & (violations == "")
    return joined_df.withColumns({"kept": passes_rules, "broken_rules": violations})


def _join_thresholds(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the most specific `limits` available for each row: group, then language, then corpus."""
    num_thresholds = thresholds_df.count()
    for level, keys in ((0, GROUP), (1, GROUP[:1])):
        level_df = thresholds_df.filter(F.col("level") == level).select(
            F.struct(*keys), "limits"
        )
        keyed_df = df.withColumn("group", F.struct(*keys))
        df = join_dimension(
            keyed_df,
            level_df.toDF("group", f"limits_{level}"),
            "group",
            "left",
            num_thresholds,
        )
    corpus_thresholds = thresholds_df.filter("level = 3").select("limits").scalar()
    return df.select(
        "*", F.coalesce("limits_0", "limits_1", corpus_thresholds).alias("limits")
    )


def _with_repeated_positions(df: DataFrame) -> DataFrame:
    """Add `repeated`: the positions in `words` covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as longs, with a hash in the
    high 32 bits and the position in the low 32. Only the few that share a hash are sorted by text.
    """
    words = F.col("words")

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def pack_ngram(_: Column, start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(*ngram_words), 32).bitwiseOR(start.cast("long"))

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        )

    def word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + (WINDOW_WORDS - 1))

    ngrams = F.col("windows")
    steps = [
        F.sort_array(
            F.transform(F.slice(words, WINDOW_WORDS, F.size(words)), pack_ngram)
        ),
        _filter_adjacent_duplicates(ngrams, lambda packed: F.shiftright(packed, 32)),
        F.sort_array(F.transform(ngrams, unpack_ngram)),
        _filter_adjacent_duplicates(ngrams, lambda ngram: ngram["words"]),
    ]
    for step in steps:
        df = df.withColumn("windows", step)
    return df.withColumn(
        "repeated", F.array_distinct(F.flatten(F.transform(ngrams, word_positions)))
    )


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        items,
        lambda item, i: key(item).isin(
            key(F.get(items, i - 1)), key(F.get(items, i + 1))
        ),
    )
