"""Tests for settings loading and the command-line interface."""

import re
from pathlib import Path

import pytest

from shelfmill.cli import main
from shelfmill.plans.spec import FillStrategy
from shelfmill.plans.tables import STORE_RETURNS
from shelfmill.settings import load_settings
from tests.support import assert_same_rows

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


def write_settings_file(base_dir: Path, source_dir: str, extra_toml: str = "") -> str:
    settings_path = base_dir / "settings.toml"
    layers = "".join(f'{name} = "{base_dir}/{name}"\n' for name in ("silver", "gold"))
    settings_path.write_text(
        f'[folders]\nsource = "{source_dir}"\n{layers}{extra_toml}'
    )
    return str(settings_path)


def test_loads_example_settings():
    assert load_settings(EXAMPLE_SETTINGS_PATH).spark["spark.checkpoint.dir"]


def test_table_options_override_table_specs(tmp_path):
    options = """
        [tables]
        item = { keep_current = true, file_limit = 2 }
        web_sales = { fill = "mean" }
    """
    tables = {
        t.name: t
        for t in load_settings(write_settings_file(tmp_path, "raw", options)).tables
    }
    assert "is_current" in tables["item"].columns
    assert tables["item"].file_limit == 2
    assert (tables["web_sales"].fill, tables["store_sales"].fill) == (
        FillStrategy.MEAN,
        FillStrategy.ZERO,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        'bronce = "x"',
        "[tables.shop]",
        '[bronze]\nforeign = "backslash"',
        'bronze = "b"\n[bronze]\nforeign = "excel"',
        "[tables.store]\nkeep_current = true",
        "[tables.store]\nfile_limit = 0",
        '[tables.item]\nfill = "median"',
        '[spark]\nspark.sql.shuffle.partitions = "8"',
    ],
)
def test_invalid_settings_are_rejected(tmp_path, mistake):
    with pytest.raises(ValueError):
        load_settings(write_settings_file(tmp_path, "raw", mistake))


def test_follow_ingests_external_files_incrementally(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    inbox_dir.mkdir()
    command = [
        "follow",
        "store_returns",
        "--inbox",
        str(inbox_dir),
        "--folder",
        str(job_dir),
    ]
    for batch_id in ("1", "2"):
        lines = [STORE_RETURNS.columns, [f" {batch_id}\t"] * len(STORE_RETURNS.columns)]
        (inbox_dir / f"{batch_id}.csv").write_text(
            "".join(",".join(line) + "\n" for line in lines)
        )
        assert main(["--settings", write_settings_file(tmp_path, "raw"), *command]) == 0
    ingested_df = spark.read.parquet(str(job_dir / "table")).select(
        "sr_item_sk", "sr_fee"
    )
    assert_same_rows(ingested_df, [("1", 1), ("2", 2)])


def test_failure_returns_nonzero_exit_code(spark, tmp_path, caplog):
    settings_path = write_settings_file(
        tmp_path, str(tmp_path / "nowhere"), f'bronze = "{tmp_path}/bronze"'
    )
    assert main(["--settings", settings_path, "bronze", "--only", "store"]) == 1
    assert "there is no source store" in caplog.text


def test_external_bronze_directory_is_read_only(spark, tmp_path):
    table_dir = tmp_path / "bronze" / "reason"
    table_dir.mkdir(parents=True)
    (table_dir / "1.csv").write_text(
        'r_reason_sk,r_reason_id,r_reason_desc\n1,a\\b,"5\\" short"\n'
    )
    settings_path = write_settings_file(
        tmp_path,
        "raw",
        f'bronze = "{table_dir.parent}"\n[bronze]\nforeign = "backslash"',
    )
    assert main(["--settings", settings_path, "bronze"]) == 1
    assert main(["--settings", settings_path, "silver", "--only", "reason"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/silver/reason"), [("1", "a\\b", '5" short')]
    )
    assert [path.name for path in table_dir.iterdir()] == ["1.csv"]
