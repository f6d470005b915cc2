"""Tests for the CLI, shipping the library to executors, and tokenizer path resolution."""

from __future__ import annotations

import zipfile

import pytest

from tests.tables import get_sample_folder
from tillhouse.llm.__main__ import main
from tillhouse.llm.corpus import TOKENIZER_FOLDER_VARIABLE, tokenizer_path
from tillhouse.llm.tasks import ship_library


def test_cli_runs_query_and_saves_output(spark, output):
    main(["main_texts", "--data", get_sample_folder("sf0.001"), "--save", output])
    assert spark.read.parquet(output).columns == ["page_id", "url", "text", "n_chars"]


def test_help_describes_queries_and_omits_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicate_groups" in help_text and "80%" in help_text
    assert "read_corpus" not in help_text and "with_digests" not in help_text


def test_ships_library_to_executors_once(spark):
    ship_library(spark)
    ship_library(spark)
    (archive_uri,) = spark.sparkContext.listFiles
    with zipfile.ZipFile(archive_uri.removeprefix("file:")) as archive:
        assert "tillhouse/llm/words.py" in archive.namelist()


def test_tokenizer_path_requires_folder_argument_or_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_FOLDER_VARIABLE, raising=False)
    assert tokenizer_path("a.model", "/models") == "/models/a.model"
    with pytest.raises(ValueError, match=TOKENIZER_FOLDER_VARIABLE):
        tokenizer_path("a.model")
