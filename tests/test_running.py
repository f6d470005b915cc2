"""Test the CLI and the shared scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.tables import SALES_HEADER, at, loaded
from tillhouse.cli import main
from tillhouse.registry import get_all_jobs
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import SHARED_FOLDER_CONFIG_KEY, get_shared_folder, stash


def make_mock_session(master, conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=spark_context)


def test_cluster_session_requires_shared_folder_config():
    configured_session = make_mock_session(
        "yarn", {SHARED_FOLDER_CONFIG_KEY: "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(make_mock_session("yarn", {}))


def test_local_session_creates_shared_folder_when_not_configured():
    local_session = make_mock_session("local[2]", {})
    get_shared_folder(local_session)
    (folder,) = local_session.sparkContext.setCheckpointDir.call_args.args
    assert Path(folder).is_dir()


def test_stash_writes_to_shared_folder(spark):
    stashed_df = stash(spark.range(5))
    assert stashed_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in stashed_df.inputFiles()
    )


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_list_command_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert dict(lines).keys() == get_all_jobs().keys()


def test_run_command_saves_result(spark, data_dirs, output):
    assert (
        main(
            ["run", "table_row_counts", "--data", data_dirs["small"], "--save", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 7


def test_run_command_passes_span_and_overwrite_to_job(spark, make_data, output):
    listings = [(area, "sales", "a.csv", 1, at(0)) for area in ("source", "landing")]
    data_dir = make_data(raw_products=loaded(0, ["P1"] * 8), file_listings=listings)
    cases = {
        "daily_list_price": ["--span", "2030-01-01..2030-01-03"],
        "pending_files": ["--overwrite"],
    }
    for name, options in cases.items():
        assert (
            main(
                [
                    "run",
                    name,
                    "--data",
                    data_dir,
                    "--save",
                    f"{output}/{name}",
                    *options,
                ]
            )
            == 0
        )
    assert [spark.read.parquet(f"{output}/{name}").count() for name in cases] == [3, 1]


def test_run_command_rejects_unsupported_job_option(spark, data_dirs):
    with pytest.raises(SystemExit, match="--strict"):
        main(["run", "table_row_counts", "--data", data_dirs["small"], "--strict"])


def test_load_command_exit_code_reflects_data_quality_checks(spark, output):
    def write_landing_file(path, *lines):
        file = Path(output, "landing", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))

    command = ["load", "--raw-schema", "cli_raw", "--staging-schema", "cli_staging"]
    for option in ("landing", "raw-zone", "tables"):
        command += [f"--{option}", f"{output}/{option}"]
    write_landing_file(
        "sales/pos_sales_2024_07.csv", SALES_HEADER, "2024-07-01,S1,P1,3,2.50,0"
    )
    write_landing_file(
        "master/products.csv", "product_id,ean,category,unit_cost", "P1,401,Bier,1.10"
    )
    assert main(command) == 1
    write_landing_file("master/stores.csv", "store_id", "S1")
    assert main(command) == 0
    assert spark.table("cli_staging.stg_pos_sales").count() == 1
