"""Test atomic publishing: readers see a complete release, old or new, regardless of where a run fails."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from funnelcast.errors import MissingInputError, SettingsError
from funnelcast.plans import releasing, scoring
from funnelcast.plans.releasing import ScoreReleases, publish_score_releases
from funnelcast.plans.run import Run
from funnelcast.settings import Settings
from funnelcast.sources import files
from funnelcast.sources.bundles import load_bundles, save_bundles
from funnelcast.sources.releases import Releases
from tests.sample_tables import read_report, write_copy

TRAINED = datetime(2026, 1, 1)
# Day of March -> {deal ID: win probability}. Deal 2's predicted outcome flips twice, and deal 3 is missing from one run.
RUNS = {
    1: {1: 0.9, 2: 0.6, 3: 0.7},
    2: {1: 0.8, 2: 0.5},
    3: {1: 0.7, 2: 0.7, 3: 0.9},
    4: {1: 0.6, 3: 0.6, 4: 0.1},
}


def power_cut(*_):
    raise RuntimeError("power cut")


def make_writer(text: str):
    def write(path: str) -> dict:
        Path(path).mkdir(parents=True)
        Path(path, "content").write_text(text)
        return {"length": len(text)}

    return write


def read_content(release) -> str:
    return Path(release.path, "content").read_text()


def test_writer_retains_latest_releases_and_deletes_its_own_expired_ones(
    spark, tmp_path
):
    releases = Releases(spark, str(tmp_path), keep=2)
    with pytest.raises(MissingInputError):
        releases.get()
    for text in ("a", "bb", "ccc", "ccc"):
        releases.publish(make_writer(text), name=text)
    assert [
        (release.number, read_content(release), release.notes["length"])
        for release in releases.kept()
    ] == [(2, "bb", 2), (3, "ccc", 3)]
    assert (
        read_content(releases.get()) == "ccc" and read_content(releases.get(2)) == "bb"
    )
    assert len(list(tmp_path.glob("release-*"))) == 2 and releases.unlisted() == []
    for number in (1, 4):
        with pytest.raises(MissingInputError, match=f"release {number}"):
            releases.get(number)


def test_orphaned_releases_from_earlier_runs_are_reported_but_not_deleted(
    spark, tmp_path, caplog
):
    first_release = Releases(spark, str(tmp_path), keep=1).publish(make_writer("a"))
    partial_dir = tmp_path / "release-00000002-killed"
    make_writer("half")(str(partial_dir))
    restarted = Releases(spark, str(tmp_path), keep=1)
    assert (
        read_content(restarted.get()) == "a"
        and read_content(restarted.publish(make_writer("b"))) == "b"
    )
    with pytest.raises(MissingInputError):
        restarted.get(1)
    assert (
        restarted.unlisted() == [first_release.path, str(partial_dir)]
        and read_content(first_release) == "a"
        and first_release.path in caplog.text
    )


@pytest.mark.parametrize("stop_in", ["write_json", "rename_to_new", "remove_own"])
def test_publish_is_atomic_and_idempotent_on_failure_at_any_step(
    spark, tmp_path, stop_in
):
    releases = Releases(spark, str(tmp_path), keep=1)
    releases.publish(make_writer("old"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(files, stop_in, power_cut)
        releases.publish(make_writer("new"), "run")
    restarted = Releases(spark, str(tmp_path), keep=1)
    assert read_content(restarted.get()) == (
        "new" if stop_in == "remove_own" else "old"
    )
    assert (
        restarted.publish(make_writer("new"), "run").number == 2
        and read_content(restarted.get()) == "new"
    )


def test_concurrent_publish_rejects_slower_writer(spark, tmp_path):
    def publish_competing_release(path: str) -> None:
        Releases(spark, str(tmp_path)).publish(make_writer("faster"))

    with pytest.raises(SettingsError, match="another run"):
        Releases(spark, str(tmp_path)).publish(publish_competing_release)
    assert read_content(Releases(spark, str(tmp_path)).get()) == "faster"


def test_score_releases_resume_and_carry_forward_outcome_since(
    spark, small_tables, tmp_path
):
    def build_prediction_log(log):
        entries = [
            (day, deal_id, probability)
            for day, run in RUNS.items()
            for deal_id, probability in run.items()
        ] + [(4, 1, 0.2)]
        common_fields = {"model_trained_at": TRAINED, "raw_score": 0.5}
        rows = [
            {
                "opportunity_id": deal_id,
                "model_used": f"m{deal_id % 2}",
                "win_probability": probability,
                **common_fields,
            }
            | {"scored_at": date(2026, 3, day)}
            for day, deal_id, probability in entries * 2
        ]
        return pa.Table.from_pylist(rows, log.schema)

    def fail_on_third_release(df, path, write=releasing.write_csv):
        (power_cut if "release-00000003" in path else write)(df, path)

    tables = write_copy(
        small_tables, tmp_path / "tables", prediction_log=build_prediction_log
    )
    settings = Settings(output_dir=str(tmp_path))
    score_releases = ScoreReleases(spark, str(tmp_path / "releases"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(releasing, "write_csv", fail_on_third_release)
        publish_score_releases(spark, tables, settings, keep=2)
    assert {
        row.opportunity_id: row.win_probability
        for row in score_releases.read().collect()
    } == RUNS[2]

    rows = (
        publish_score_releases(spark, tables, settings, keep=2)
        .orderBy("release", "rank")
        .collect()
    )
    assert [
        (
            row.release,
            row.is_current,
            row.rank,
            row.opportunity_id,
            row.outcome_since.day,
        )
        for row in rows
    ] == [
        *[(3, False, 1, 3, 3), (3, False, 2, 1, 1), (3, False, 3, 2, 3)],
        *[(4, True, 1, 1, 1), (4, True, 2, 3, 3), (4, True, 3, 4, 4)],
    ]
    current = score_releases.releases.get()
    assert read_report(Path(current.path, "ranking")).opportunity_id.tolist() == [
        "1",
        "3",
        "4",
    ]
    assert sorted(
        path.name for path in Path(current.path, "scores").glob("model=*")
    ) == ["model=m0", "model=m1"]
    assert score_releases.publish(score_releases.read(3), date(2026, 3, 4)) == current
    with pytest.raises(SettingsError, match="older"):
        score_releases.publish(score_releases.read(), date(2026, 3, 1))


def test_empty_log_creates_no_release_but_empty_run_does(spark, small_tables, tmp_path):
    tables = write_copy(
        small_tables, tmp_path / "tables", prediction_log=lambda log: log[:0]
    )
    empty_df = publish_score_releases(spark, tables)
    assert (
        empty_df.isEmpty()
        and empty_df.columns[0] == "release"
        and empty_df.columns[-2:] == ["rank", "outcome_since"]
    )
    releases = ScoreReleases(spark, str(tmp_path / "releases"))
    assert (
        releases.publish(empty_df, date(2026, 3, 1)).number == 1
        and releases.read().isEmpty()
    )


def test_failed_scoring_run_preserves_scores_and_empty_run_replaces_them(
    spark, small_tables, tmp_path
):
    settings = Settings(output_dir=str(tmp_path))
    n_scored = scoring.score_open_deals(spark, small_tables, settings).count()
    closed_only_tables = write_copy(
        small_tables,
        tmp_path / "tables",
        deal_exports=lambda table: table.filter(pc.field("export_kind") == "closed"),
    )

    def count_published_rows() -> tuple[int, int]:
        report = read_report(
            Path(scoring.scoring_releases(spark, str(tmp_path)).get().path, "scores")
        )
        return scoring.load_published_scores(
            Run(spark, small_tables, settings)
        ).count(), len(report)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(scoring, "with_rank", power_cut)
        scoring.score_open_deals(spark, closed_only_tables, settings)
    assert (
        count_published_rows() == (n_scored, n_scored)
        and len(list((tmp_path / "scored").glob("release-*"))) == 1
    )
    assert scoring.score_open_deals(
        spark, closed_only_tables, settings
    ).isEmpty() and count_published_rows() == (0, 0)


def test_routing_reads_each_wide_row_once_and_quarantines_raw_values(
    spark, rough_tables
):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, "string", useArrow=False
    )
    raw_df = spark.read.parquet(f"{rough_tables}/deal_exports.parquet").filter(
        "export_kind = 'open'"
    )
    run = Run(
        spark,
        rough_tables,
        Settings(),
        raw_df.withColumn("sector", counting_udf("sector")),
    )
    scoring.load_published_scores(run)
    assert (
        read_count.value
        == raw_df.count()
        == sum(scoring.scoring_releases(spark, run.path()).get().notes.values())
    )

    columns = ["opportunity_id", "sector", "active_contact_count"]
    duplicates_df = raw_df.join(
        raw_df.groupBy("opportunity_id").count().filter("count > 1"), "opportunity_id"
    )
    quarantined_df = spark.read.parquet(run.path("quarantine", "open_export"))
    actual, expected = (
        sorted(df.select(*columns).collect(), key=repr)
        for df in (quarantined_df, duplicates_df)
    )
    assert actual == expected != []


def test_failed_save_preserves_previous_bundle(spark, small_tables, tmp_path):
    old_bundles = Run(spark, small_tables, Settings(models=("suspect",))).bundles()
    new_bundles = {"suspect": replace(old_bundles["suspect"], calibrator=None)}
    save_bundles(spark, old_bundles, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(files, "rename_to_new", power_cut)
        save_bundles(spark, new_bundles, str(tmp_path))
    assert load_bundles(spark, str(tmp_path), ["suspect"]) == old_bundles
    save_bundles(spark, new_bundles, str(tmp_path))
    assert load_bundles(spark, str(tmp_path), ["suspect"]) == new_bundles
