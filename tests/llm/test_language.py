"""Tests for language identification: held-out accuracy and rejection criteria."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import write_data_folder, documents, prose, read_sample_rows
from tests.tables import to_multiset, collect_row_counts, get_sample_folder
from tillhouse.llm import language
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillhouse.llm.queries import language_predictions

LABELLED_ROWS = [
    (n, prose(n, 80, lang), lang, "web")
    for n, lang in enumerate(["aa", "aa", "zz"] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, LABELLED_ROWS))


def test_held_out_accuracy(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = language_predictions(spark, get_sample_folder()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_accuracy_on_five_word_prefixes(spark):
    fitted_model = fit_language_model(
        read_corpus(spark, get_sample_folder()).filter("doc_id % 2 = 0")
    )
    held_out = [row for row in read_sample_rows("documents") if row["doc_id"] % 2]
    predictions = [
        fitted_model.predict(" ".join(row["text"].split()[:5])) for row in held_out
    ]
    is_correct = [
        lang == row["lang"] and margin >= 0.02
        for (lang, margin), row in zip(predictions, held_out)
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    sample_dir = get_sample_folder("sf0.001")
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    masked_df = read_corpus(spark, sample_dir).withColumns(
        {"lang": masked_lang, "source": F.lit("one")}
    )
    data_dir = write_data_folder(
        tmp_path, documents=masked_df.orderBy(F.desc("doc_id"))
    )
    assert collect_row_counts(
        language_predictions(spark, data_dir)
    ) == collect_row_counts(language_predictions(spark, sample_dir))


def test_rejects_texts_with_no_letters_or_low_margin(spark, model):
    texts = [
        prose("a"),
        prose("z", 100, "zz").upper(),
        None,
        "",
        "12 ?!",
        "日本語の文章です",
    ]
    docs_df = documents(spark, texts)
    assert collect_row_counts(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "rejected"
    ) == to_multiset(
        (0, "aa", False),
        (1, "zz", False),
        (2, "und", True),
        (3, "und", True),
        (4, "und", True),
        (5, "aa", True),
    )
    assert collect_row_counts(
        drop_unidentified(docs_df, model), "doc_id"
    ) == to_multiset((0,), (1,))


def test_prediction_uses_full_text_and_mixed_languages_reduce_margin(model):
    predicted_lang, margin = model.predict(f"{prose(1, 600)} {prose(2, 3000, 'zz')}")
    assert predicted_lang == "zz"
    assert margin < model.predict(prose(2, 3000, "zz"))[1]


def test_training_sample_is_bounded_and_ignores_duplicates(spark):
    baseline_model = fit_language_model(
        documents(spark, LABELLED_ROWS), excerpts=4, excerpt_chars=50
    )
    model_with_duplicates = fit_language_model(
        documents(spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 500), 4, 50
    )
    assert baseline_model == model_with_duplicates
    assert all(
        len(content.decode()) <= 4 * 51 + 1
        for content in baseline_model.dictionaries.values()
    )


def test_predicts_undetermined_without_labels_and_raises_on_too_many_languages(
    spark, monkeypatch
):
    unlabelled_df = documents(spark, [(1, prose(1), None, None), (2, None, "aa", None)])
    assert fit_language_model(unlabelled_df).predict(prose(1)) == ("und", 0.0)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(documents(spark, LABELLED_ROWS), excerpts=1)
