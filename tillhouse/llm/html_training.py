"""Fit the block classifier for main-text extraction to a crawl, without manual labels.

Pages that mark up their `article` and boilerplate are easy to classify, so the initial model
pseudo-labels them. Each such page is then used for training twice: unchanged, and with its semantic
tags and class, id and role names stripped. This lets the model generalize from a crawl's
well-structured pages to those without semantic markup.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import Page, parse_page
from tillhouse.llm.html_extraction import (
    ContentModel,
    BlockFeatures,
    extract_block_features,
    label_blocks,
)
from tillhouse.llm.html_furniture import BOILERPLATE_TAGS
from tillhouse.llm.tasks import make_text_udf

_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main"}
_EXAMPLES_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.float64()), "is_content": pa.bool_()})
)
# Features are rounded to one decimal place to bound the number of distinct training examples.
_FEATURE_DIGITS = 1
_TOLERANCE = 1e-7


def fit_content_model(
    pages: DataFrame,
    initial_model: ContentModel = ContentModel(),
    sample_size: int = 512,
    l2_penalty: float = 0.01,
) -> ContentModel:
    """Fit weights by logistic regression on at most `sample_size` pages that have an `article`.

    Pages are hashed by `html` into `sample_size` buckets and the lowest hash in each bucket is
    sampled, so duplicates count once and the result is independent of row order. Every page has
    equal weight regardless of length. `l2_penalty` is the strength of the pull toward the weights of
    `initial_model`, which keeps them stable where the sample has little signal. Null and empty pages
    are ignored, and `initial_model` is returned if there are no training examples.
    """
    if l2_penalty <= 0:
        raise ValueError("The pull must be positive, or weights can grow without end")
    examples = _build_weighted_examples(
        _sample_pages(pages, sample_size), initial_model
    ).collect()
    if not examples:
        return initial_model
    features, labels, sample_weights = map(np.array, zip(*sorted(examples)))
    fitted_weights = _fit_logistic_regression(
        features,
        labels,
        sample_weights / sample_weights.sum(),
        np.array(initial_model.weights),
        l2_penalty,
    )
    return replace(
        initial_model, weights=BlockFeatures(*fitted_weights.round(3).tolist())
    )


def _sample_pages(pages: DataFrame, num_buckets: int) -> DataFrame:
    html = F.col("html")
    html_hash = F.xxhash64("html")
    # Use substring matching because a regex would first decode and copy every page.
    article_pages = pages.filter(
        html.contains("</article>") | html.contains("</ARTICLE>")
    )
    bucket_minima = (
        article_pages.groupBy(F.pmod(html_hash, F.lit(num_buckets)))
        .agg(F.min(html_hash))
        .collect()
    )
    return (
        pages.filter(html_hash.isin([min_hash for _, min_hash in bucket_minima]))
        .select("html")
        .distinct()
    )


def _build_weighted_examples(
    sample: DataFrame, initial_model: ContentModel
) -> DataFrame:
    """Aggregate examples by `features` and `is_content`, giving each page a total weight of 1."""

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        pages = map(parse_page, html_batch.to_pylist())
        return pa.array(
            [_extract_examples(page, initial_model) for page in pages], _EXAMPLES_TYPE
        )

    result_type = "array<struct<features: array<double>, is_content: boolean>>"
    examples = make_text_udf(sample.sparkSession, extract_batch, result_type)("html")
    return (
        sample.select(examples.alias("examples"))
        .select(F.size("examples").alias("on_page"), F.inline_outer("examples"))
        .filter("features IS NOT NULL")
        .groupBy("features", "is_content")
        .agg(F.sum(1 / F.col("on_page")))
    )


def _extract_examples(
    page: Page, initial_model: ContentModel
) -> list[tuple[list[float], bool]]:
    labels = label_blocks(page, initial_model)
    return [
        ([round(float(value), _FEATURE_DIGITS) for value in features], is_content)
        for variant in (page, _strip_semantic_markup(page))
        for features, is_content in zip(extract_block_features(variant), labels)
    ]


def _strip_semantic_markup(page: Page) -> Page:
    """Return a copy of the page with semantic tags replaced by `div` and all `names` cleared."""
    elements = [
        replace(
            element,
            tag="div" if element.tag in _SEMANTIC_TAGS else element.tag,
            names="",
        )
        for element in page.elements
    ]
    return replace(page, elements=elements)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    initial_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize the loss with Newton steps, using an upper bound on the Hessian to avoid overshooting."""
    inv_hessian = np.linalg.inv(
        features.T * sample_weights @ features / 4
        + l2_penalty * np.eye(len(initial_weights))
    )
    weights = initial_weights
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        step = inv_hessian @ (
            features.T @ (sample_weights * (labels - probabilities))
            - l2_penalty * (weights - initial_weights)
        )
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            return weights
