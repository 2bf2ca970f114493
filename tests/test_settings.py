"""Tests for settings and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from funnelcast.cli import all_jobs, main
from funnelcast.errors import SettingsError
from funnelcast.settings import DEFAULTS, load_settings, override
from tests.sample_tables import read_report, report_partition_paths

ROOT = Path(__file__).parents[1]


def test_example_settings_match_defaults():
    assert load_settings(ROOT / "settings.example.toml") == DEFAULTS


def test_override_updates_nested_keys_and_preserves_others():
    settings = override(
        DEFAULTS,
        {"today": "2027-01-04", "models": ["suspect"], "crm": {"won_stage": "Won"}},
    )
    assert (settings.today, settings.models, settings.crm.won_stage) == (
        date(2027, 1, 4),
        ("suspect",),
        "Won",
    )
    assert settings.crm.lost_stage == DEFAULTS.crm.lost_stage


@pytest.mark.parametrize(
    "values",
    [
        {"models": ["lead"]},
        {"models": []},
        {"calibration": "platt"},
        {"reuse": ["models"]},
        {"boosting": {"depth": 9}},
        {"split": {"test_fraction": 1}},
        {"windows": {"train_cutoff": "2026-08-01"}},
        {"crm": {"won": "Won"}},
        {"features": {"shared": ["initiative"]}},
        {"features": {"metadata": ["headcount"]}},
        {"features": {"categories": ["amount"]}},
        {"encoding": {"columns": ["label_won"]}},
        {"encoding": {"columns": ["account_id"], "folds": 1}},
        {
            "encoding": {"columns": ["account_id"]},
            "features": {"suspect_extras": ["account_rate"]},
        },
    ],
)
def test_override_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        override(DEFAULTS, values)


def test_all_jobs_are_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_cli_forwards_model_and_direction(spark, small_tables, tmp_path):
    dir_args = ["--data-dir", small_tables, "--output-dir", str(tmp_path)]
    assert (
        main(
            [
                "historical_segment_reasons",
                *dir_args,
                "--model",
                "suspect",
                "--direction",
                "win",
            ]
        )
        == 0
    )
    (report_path,) = report_partition_paths(tmp_path, "historical_reasons").values()
    assert report_path.parts[-2:] == ("direction=win", "model_name=suspect")
    result_df = spark.read.parquet(
        str(tmp_path / "results" / "historical_segment_reasons")
    )
    assert len(read_report(report_path)) == result_df.count()


def test_cli_uses_current_date_unless_overridden(spark, small_tables, tmp_path):
    command = [
        "reassignment_alerts",
        "--data-dir",
        small_tables,
        "--output-dir",
        str(tmp_path),
    ]
    command += ["--settings", str(ROOT / "settings.example.toml")]
    for options, expected_date in (
        ([], date.today()),
        (["--today", "2020-02-29"], date(2020, 2, 29)),
    ):
        assert main(command + options) == 0
        assert set(
            read_report(report_partition_paths(tmp_path, "alerts")[""]).alert_date
        ) == {str(expected_date)}


def test_cli_reports_missing_input_without_traceback(spark, tmp_path, caplog):
    assert (
        main(
            [
                "funnel_conversion",
                "--data-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "table opportunities not found" in caplog.text
