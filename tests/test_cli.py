"""Test the command-line interface and settings loading."""

import math

import pytest

from tests.support import assert_tables_equal, records
from txnrisk.cli import main
from txnrisk.plans.latency import latency_report
from txnrisk.settings import Settings, WindowSettings, load_settings
from txnrisk.sources.tables import read_table


def test_profile_is_printed_or_saved_without_truncation(spark, tmp_path, capfd):
    (wide_csv := tmp_path / "wide.csv").write_text(
        ",".join(f"column{i}" for i in range(250))
    )
    main(["profile", str(wide_csv)])
    main(["profile", str(wide_csv), "--save", str(tmp_path / "profile")])
    assert (
        capfd.readouterr().out.count("wide.csv")
        == spark.read.parquet(str(tmp_path / "profile")).count()
        == 250
    )


def test_run_command_saves_job_output(spark, small_data_dir, tmp_path):
    main(["run", "latency_report", small_data_dir, "--save", str(tmp_path / "report")])
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "report")),
        latency_report(spark, small_data_dir),
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    (path := tmp_path / "settings.toml").write_text(
        "threshold = 0.8\n[windows]\nlateness_s = 30"
    )
    assert load_settings(str(path)) == Settings(
        threshold=0.8, windows=WindowSettings(lateness_s=30)
    )


@pytest.mark.parametrize(
    "text", ["treshold = 0.8", "[windows]\nslide_s = 7", "[windows]\nlateness_s = -1"]
)
def test_rejects_invalid_settings(tmp_path, text):
    (path := tmp_path / "settings.toml").write_text(text)
    with pytest.raises((TypeError, ValueError)):
        load_settings(str(path))
