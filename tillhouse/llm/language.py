"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of sampled words, most frequent last. A
document's words are compressed with every dictionary, and the language with the smallest output is
predicted. If the margin over the runner-up is too small, the text is rejected as mixed-language, in
an unknown language or too short.

Dictionaries store individual words rather than running text. Otherwise, a footer sampled for one
language would bias every document containing that footer towards that language.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import readable, make_text_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 400

# Compress long texts in chunks so that matches within the text don't outweigh the dictionary.
_CHUNK_BYTES = 2048
# This level uses greedy matching. The highest levels are far less accurate on short texts.
_LEVEL, _MIN_MATCH = 5, 4
# Without padding, Zstandard stores very short inputs uncompressed and all languages tie.
_PADDING = bytes(32)

_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass
class LanguageModel:
    """Compression dictionaries keyed by language. Ties are broken by insertion order."""

    dictionaries: dict[str, bytes]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its relative size reduction over the runner-up."""
        languages = list(self.dictionaries)
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(languages) == 1:
            return languages[0], 1.0
        data = _join_words(_extract_unique_words(text))
        chunks = [
            data[i : i + _CHUNK_BYTES] + _PADDING
            for i in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_size, second_size = sorted(sizes)[:2]
        return (
            languages[sizes.index(best_size)],
            (second_size - best_size) / second_size,
        )

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return list(map(_build_compressor, self.dictionaries.values()))


def fit_language_model(
    docs: DataFrame, excerpts: int = 512, excerpt_chars: int = 512
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and a `text` containing at least one letter.

    The sample is bounded: per language, at most `excerpts` texts each contribute their middle
    `excerpt_chars` characters. Texts are hashed into `excerpts` buckets, and the text with the
    lowest hash in each bucket is sampled. Duplicates are therefore sampled once, the result is
    independent of row order, and each task shuffles only its per-bucket minima. Raises `ValueError`
    if the sample exceeds the size of `MAX_LANGUAGES` fully sampled languages.
    """
    text = F.col("text")
    text_hash = F.xxhash64("text")
    excerpt_start = (
        F.greatest((F.length(text) - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    )
    candidates_df = docs.filter(F.isnotnull("lang") & text.rlike(r"\p{L}")).select(
        "lang",
        F.pmod(text_hash, F.lit(excerpts)).alias("slot"),
        F.struct(
            text_hash, readable(F.substring(text, excerpt_start, excerpt_chars))
        ).alias("offer"),
    )
    samples_df = candidates_df.groupBy("lang", "slot").agg(F.min("offer"), F.count("*"))
    max_samples = MAX_LANGUAGES * excerpts
    sample_rows = samples_df.orderBy("lang", "slot").limit(max_samples + 1).collect()
    if len(sample_rows) > max_samples:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")

    word_counts = defaultdict(Counter)
    doc_counts = Counter()
    for language, _, (_, excerpt), count in sample_rows:
        word_counts[language].update(_extract_unique_words(excerpt))
        doc_counts[language] += count
    return LanguageModel(
        {
            language: _join_words(
                sorted(word_counts[language], key=word_counts[language].get)
            )
            for language, _ in doc_counts.most_common()
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (the margin, 0 to 1) and `rejected` for each row.

    Predictions use only the text, without truncation. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model has no languages. Ties resolve to the more
    frequent language, with score 0. A row is rejected if its score is below `min_margin`. Null ids
    and duplicate rows are scored like any other row, empty input returns no rows, and other columns
    are ignored.
    """
    predictions_df = docs.select(
        "doc_id", _predict_language(docs, model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*").withColumn(
        "rejected", F.col("score") < min_margin
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving all columns unchanged."""
    return docs.filter(_predict_language(docs, model)["score"] >= min_margin)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.predict, texts.to_pylist()), _PREDICTION_TYPE
        )

    return make_text_udf(docs.sparkSession, predict, "lang_pred string, score double")(
        "text"
    )


def _extract_unique_words(text: str) -> list[bytes]:
    """Return distinct words. Repeats, case, digits and ASCII symbols carry no language signal."""
    return list(
        dict.fromkeys(text.lower().encode().translate(None, _IGNORED_BYTES).split())
    )


def _join_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
