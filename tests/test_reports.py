"""Test that reports and extracts are replaced atomically and unaffected partitions are retained without copying."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from funnelcast.cli import main
from funnelcast.errors import MissingInputError
from funnelcast.plans import extraction
from funnelcast.plans.run import Run, extract_releases
from funnelcast.settings import Settings
from funnelcast.sources import files
from funnelcast.sources.reports import Report
from tests.sample_tables import read_report, write_copy

LINES = "model string, band int, note string"
BY = ["model", "band"]


def power_cut(*_):
    raise RuntimeError("power cut")


def cells(report: Report, release_number: int | None = None) -> list[tuple]:
    return sorted(map(tuple, report.read(release_number).collect()))


def test_publish_overwrites_only_requested_or_incoming_partitions(
    spark, frame, tmp_path
):
    report = Report(spark, str(tmp_path / "a report"))
    initial_rows = [("a", 1, "x"), ("a", 2, "x"), ("ab", 1, "x,\n")]
    with pytest.raises(MissingInputError, match="the report"):
        report.parts()
    report.publish(frame(LINES, [*initial_rows, ("c/d", 1, "x"), ("c/d", 2, "x")]), BY)
    unchanged_path = report.parts()["model=ab/band=1"]
    report.publish(frame(LINES, [("a", 1, "y"), ("c/d", 2, "y")]), BY, {"model": ["a"]})
    assert cells(report) == [
        ("a", "1", "y"),
        ("ab", "1", "x,\n"),
        ("c/d", "1", "x"),
        ("c/d", "2", "y"),
    ]
    assert (
        len(cells(report, 1)) == 5
        and report.parts()["model=ab/band=1"] == unchanged_path
    )

    copy_dir = shutil.copytree(tmp_path / "a report", tmp_path / "copy")
    assert all(
        Path(path).is_relative_to(copy_dir)
        for path in Report(spark, str(copy_dir)).parts().values()
    )
    report.publish(frame(LINES, []), BY)
    assert cells(report) == [] and report.read().columns == ["model", "band", "note"]


def test_release_dir_is_deleted_only_when_no_retained_release_references_it(
    spark, frame, tmp_path
):
    report = Report(spark, str(tmp_path))

    def publish_and_list_releases(*models: str) -> list[int]:
        for model in models:
            report.publish(frame(LINES, [(model, 1, "x")]), BY, {"model": [model]})
        return sorted(
            int(path.name.split("-")[1]) for path in tmp_path.glob("release-*")
        )

    assert (
        publish_and_list_releases("a", "b", "b", "b") == [1, 3, 4]
        and report.releases.unlisted() == []
    )
    assert publish_and_list_releases("a", "a") == [4, 5, 6] and cells(report) == [
        ("a", "1", "x"),
        ("b", "1", "x"),
    ]


def test_failed_write_or_commit_preserves_previous_report(spark, frame, tmp_path):
    report = Report(spark, str(tmp_path))
    df = frame(LINES, [("a", 1, "old")])
    report.publish(df)
    with pytest.raises(Exception, match="disk full"):
        report.publish(df.filter("assert_true(rand() > 2, 'disk full') IS NULL"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(files, "rename_to_new", power_cut)
        report.publish(df.limit(0))
    assert cells(report) == [("a", "1", "old")] and len(report.releases.unlisted()) == 1
    report.publish(frame(LINES, [("b", 1, "new")]), BY, {"model": ["b"]})
    assert cells(report) == [("b", "1", "new")]


def test_cli_lists_current_and_unreachable_outputs(spark, frame, tmp_path, capsys):
    report_dir = str(tmp_path / "reports" / "notes")
    df = frame(LINES, [("a", 1, "x"), ("b", 1, "x")])
    release_paths = [
        Report(spark, report_dir)
        .publish(df.filter(f"model = '{model}'"), ["model"], {"model": [model]})
        .path
        for model in "abbb"
    ]
    assert main(["outputs", "--output-dir", str(tmp_path)]) == 0
    assert [line.split("\t") for line in capsys.readouterr().out.splitlines()] == [
        ["reports/notes", "current", release_paths[3]],
        ["reports/notes", "current", f"{release_paths[0]}/model=a"],
        ["reports/notes", "unreachable", release_paths[1]],
    ]


def test_failed_extract_preserves_previous_table_and_csv(spark, small_tables, tmp_path):
    settings = Settings(output_dir=str(tmp_path / "output"))
    n_deals = extraction.open_deal_extract(spark, small_tables, settings).count()
    tables_without_deals = write_copy(
        small_tables, tmp_path / "tables", opportunities=lambda table: table[:0]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(extraction, "write_csv", power_cut)
        extraction.open_deal_extract(spark, tables_without_deals, settings)
    csv_rows = read_report(
        Path(
            extract_releases(spark, settings.output_dir, "open").get().path, "open.csv"
        )
    )
    downstream_run = Run(spark, "no sources", replace(settings, reuse=("extracts",)))
    assert downstream_run.export("open").count() == len(csv_rows) == n_deals > 0
