"""Tests for license scanning: exact matching of license names and fuzzy matching of notices."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparison import assert_same_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    write_data_folder,
    documents,
    prose,
)
from tests.tables import to_multiset, collect_row_counts, get_sample_folder
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_mentions

MIT_NOTICE = next(
    template.text
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def generate_shuffled_license_names(count):
    """Yield random sequences of words from license names to produce many near matches."""
    rng = Random(1)
    fragments = [
        "CC",
        "by",
        "MIT",
        "license",
        "Apache",
        "GNU general",
        "public",
        "licenseé",
        "é",
    ]
    for _ in range(count):
        yield "".join(rng.choice(fragments) + rng.choice(" -\n_") for _ in range(30))


@pytest.mark.parametrize("made_up", [False, True])
def test_base_license_positions_match_reference_sql(spark, tmp_path, made_up):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "by cc",
        "cc by " * 3000,
        *generate_shuffled_license_names(200),
    ]
    data_dir = (
        write_data_folder(tmp_path, documents=documents(spark, texts))
        if made_up
        else get_sample_folder()
    )
    result = license_mentions(spark, data_dir).toArrow()
    expected = run_reference_sql("license_base_places", data_dir)
    assert_same_table(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_every_template_matches_its_own_text(spark):
    rows = scan_licenses(
        documents(spark, [template.text for template in TEMPLATES])
    ).collect()
    for row in rows:
        assert TEMPLATES[row.doc_id].label in row.labels.split(",")
        assert row.score == 1


def test_edited_notice_matches_only_with_key_phrases_intact(spark):
    # The notice text is deliberately altered for this test.
    reworded = MIT_NOTICE.replace("any person obtaining", "anyone who has got hold of")
    texts = [
        f"{prose(1)}\n * {reworded.replace('documentation ', '')}\n{prose(2)}",
        MIT_NOTICE.replace("free of charge", "free of doubt"),
        f"Permission is hereby granted, free of charge, {prose(3, 20)} without restriction",
        " ".join(reversed(MIT_NOTICE.split())),
    ]
    rows_by_id = {
        row.doc_id: row for row in scan_licenses(documents(spark, texts)).collect()
    }
    assert [rows_by_id[doc_id].labels for doc_id in range(4)] == ["mit", "", "", ""]
    assert 0.75 <= rows_by_id[0].score < 1
    assert rows_by_id[0].n_base == 0


def test_supports_custom_templates_and_duplicate_ids(spark):
    templates = [LicenseTemplate("house", "Hausregel", is_base=True)]
    rows = [(None, "die HAUSREGEL", None, None)] * 2 + [
        (None, "MIT License", None, None)
    ]
    result_df = scan_licenses(documents(spark, rows), templates)
    assert collect_row_counts(
        result_df, "n_base", "first_word", "labels"
    ) == to_multiset((1, 1, "house"), (1, 1, "house"), (0, None, ""))
