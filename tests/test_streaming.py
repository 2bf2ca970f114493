"""Tests that streaming jobs match their reference SQL, even after mid-batch crashes and late-arriving files."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from funnelcast.definitions import list_sql_jobs
from funnelcast.errors import DataQualityError
from funnelcast.runtime import map_concurrently, get_checkpoint_dir
from funnelcast.settings import Settings
from funnelcast.sources.csv_files import write_csv
from funnelcast.sources.logs import AppendLog
from funnelcast.streaming.feeds import StreamRun
from funnelcast.streaming.jobs import stream_latest_scores, stream_prediction_outcomes
from tests.comparing import assert_same_rows, run_reference_sql

STREAMING_JOBS = [name for name in list_sql_jobs() if name.startswith("stream_")]

FEEDS = {
    "stream_latest_scores": ["prediction_log"],
    "stream_prediction_outcomes": ["prediction_log", "stage_history"],
    "stream_reassignment_alerts": ["opportunities"],
    "stream_score_open_deals": ["deal_exports"],
    "stream_stage_progress": ["stage_history"],
    "stream_stage_task_counts": ["tasks"],
    "stream_weekly_account_activity": ["tasks", "meetings"],
}


@pytest.fixture(scope="module")
def outputs(run_side_by_side, rough_tables, tmp_path_factory):
    """Crash each stream after its second batch is written but before Spark commits it, add a third file and restart."""
    original_catch_up = StreamRun.catch_up
    crashed_batches = set()
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}

    def catch_up_with_one_crash(run, name, stream, sink):
        def write_and_crash(batch_df, batch_id):
            is_new_batch = sink(batch_df, batch_id)
            if batch_id == f"{name}-1" and batch_id not in crashed_batches:
                crashed_batches.add(batch_id)
                raise RuntimeError("power cut")
            return is_new_batch

        original_catch_up(run, name, stream, write_and_crash)

    def crash_and_restart(job, spark, data_dir):
        job_dir = job_dirs[job.__name__]
        late_files = [
            Path(f"{feed}.parquet", "part-2.parquet") for feed in FEEDS[job.__name__]
        ]
        ignored_by_dir = {
            str(Path(data_dir, file).parent): [file.name] for file in late_files
        }
        landing_dir = shutil.copytree(
            data_dir,
            job_dir / "tables",
            ignore=lambda parent, _: ignored_by_dir.get(str(parent), []),
        )
        settings = Settings(output_dir=str(job_dir / "output"), state_partitions=2)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, landing_dir, settings)
        for file in late_files:
            shutil.copyfile(Path(data_dir, file), landing_dir / file)
        batch_predictions_df = spark.read.parquet(f"{data_dir}/prediction_log.parquet")
        AppendLog(spark, f"{settings.output_dir}/prediction_log").append(
            batch_predictions_df, "a-batch-run"
        )
        return job(spark, landing_dir, settings)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "catch_up", catch_up_with_one_crash)
        return run_side_by_side(STREAMING_JOBS, rough_tables, crash_and_restart)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_matches_reference_sql(outputs, name):
    assert_same_rows(outputs.job_table(name), outputs.stated_table(name))


def test_temporary_batch_data_is_removed_from_checkpoint_dir(spark, outputs):
    scratch_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"), "funnelcast")
    assert (
        list(scratch_dir.glob("table-*"))
        and not list(scratch_dir.glob("batch-*"))
        and not list(scratch_dir.glob("work-*"))
    )


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, small_tables, tmp_path
):
    settings = Settings(output_dir=str(tmp_path), stream_batches=4)
    conf_before = spark.conf.getAll
    stream_latest_scores(spark, small_tables, settings)
    rerun_df = stream_latest_scores(spark, small_tables, settings)
    assert_same_rows(
        rerun_df.toArrow(), run_reference_sql(small_tables, "stream_latest_scores")
    )
    assert len(list((tmp_path / "latest_scores").iterdir())) == 4
    assert spark.conf.getAll == conf_before


def test_stream_reads_rows_added_to_single_file_and_rejects_other_changes(
    spark, small_tables, tmp_path
):
    log = pq.read_table(f"{small_tables}/prediction_log.parquet")
    single_file = tmp_path / "single" / "prediction_log.parquet"
    part_file = tmp_path / "prediction_log.parquet" / "a.parquet"

    def write_and_run(table, path, data_dir):
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table, path)
        return stream_latest_scores(
            spark,
            data_dir,
            Settings(output_dir=str(data_dir / "output"), stream_batches=1),
        )

    write_and_run(log[::2], single_file, single_file.parent)
    assert_same_rows(
        write_and_run(log, single_file, single_file.parent).toArrow(),
        run_reference_sql(small_tables, "stream_latest_scores"),
    )
    with pytest.raises(DataQualityError, match="changed or gone"):
        write_and_run(log[1:], single_file, single_file.parent)
    write_and_run(log[::2], part_file, tmp_path)
    with pytest.raises(DataQualityError, match="a.parquet has changed"):
        write_and_run(log, part_file, tmp_path)


def test_stream_reads_new_files_in_orc_and_csv_directories(
    spark, small_tables, tmp_path
):
    log_df = spark.read.parquet(f"{small_tables}/prediction_log.parquet").coalesce(1)

    def run_in_two_increments(source_format):
        settings = Settings(
            output_dir=str(tmp_path / source_format), source_format=source_format
        )
        for i in (0, 1):
            batch_df = log_df.filter(f"pmod(hash(scored_at), 2) = {i}")
            staging_dir = str(tmp_path / f"{source_format}-{i}")
            (
                write_csv(batch_df, staging_dir)
                if source_format == "csv"
                else batch_df.write.orc(staging_dir)
            )
            shutil.copytree(
                staging_dir,
                tmp_path / f"prediction_log.{source_format}",
                dirs_exist_ok=True,
            )
            latest_df = stream_latest_scores(spark, tmp_path, settings)
        return latest_df.toArrow()

    for actual in map_concurrently(["orc", "csv"], run_in_two_increments).values():
        assert_same_rows(
            actual, run_reference_sql(small_tables, "stream_latest_scores")
        )


def test_stream_join_disables_rocksdb_preallocation_and_restores_session_conf(
    spark, small_tables, tmp_path
):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    values_at_start = []

    def capture_conf_and_fail(_):
        values_at_start.append(spark.conf.get(conf_key, None))
        raise RuntimeError("not started")

    with patch(
        "pyspark.sql.streaming.DataStreamWriter.start", capture_conf_and_fail
    ), pytest.raises(RuntimeError):
        stream_prediction_outcomes(
            spark, small_tables, Settings(output_dir=str(tmp_path))
        )
    assert values_at_start == ["false"] and spark.conf.get(conf_key, None) is None


def test_prediction_deduplication_and_join_share_one_shuffle(
    spark, small_tables, tmp_path, capsys
):
    original_stop = StreamingQuery.stop
    settings = Settings(output_dir=str(tmp_path), stream_batches=1, state_partitions=2)
    with patch.object(
        StreamingQuery, "stop", lambda query: (query.explain(), original_stop(query))
    ):
        joined_df = stream_prediction_outcomes(spark, small_tables, settings)
    (prediction_subplan,) = re.findall(
        r"StreamingSymmetricHashJoin.*?FileScan", capsys.readouterr().out, re.DOTALL
    )
    assert (
        "StreamingDeduplicate" in prediction_subplan
        and prediction_subplan.count("Exchange") == 1
    )
    assert_same_rows(
        joined_df.toArrow(),
        run_reference_sql(small_tables, "stream_prediction_outcomes"),
    )


@pytest.mark.parametrize("began_unpinned", [False, True])
def test_stream_join_emits_no_duplicates_after_restart_with_new_partition_count(
    spark, small_tables, tmp_path, began_unpinned
):
    base_prediction = {
        "model_used": "suspect",
        "model_trained_at": datetime(2026, 1, 1),
        "win_probability": 0.75,
    }
    predictions = [
        base_prediction | {"opportunity_id": deal_id, "scored_at": day} | null_override
        for deal_id in (1, 2, 3, None)
        for day in (date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 9), None)
        for null_override in ({}, {"win_probability": None}, {"model_used": None})
    ]
    won = {
        "stage_name": "Closed Won / Implemented",
        "is_current": True,
        "slice_start": datetime(2026, 3, 9, 12),
    }
    initial_history = [
        won | {"opportunity_id": 1},
        won,
        won | {"opportunity_id": 3, "slice_start": None},
    ]
    new_history = [
        won | {"opportunity_id": 2},
        won | {"opportunity_id": 1, "stage_name": "Closed Lost."},
    ]

    def write_and_run(num_partitions, **feeds):
        for name, rows in feeds.items():
            schema = pq.read_schema(f"{small_tables}/{name}.parquet")
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                tmp_path / f"{name}.parquet" / f"{num_partitions}.parquet",
            )
        settings = Settings(
            output_dir=str(tmp_path / "output"), state_partitions=num_partitions
        )
        return stream_prediction_outcomes(spark, tmp_path, settings).collect()

    with pytest.MonkeyPatch.context() as first_run_patch:
        if began_unpinned:
            first_run_patch.setattr(StreamRun, "pin_partitions", lambda *_: None)
        assert (
            len(
                write_and_run(
                    3, prediction_log=predictions * 2, stage_history=initial_history
                )
            )
            == 6
        )
    assert len(write_and_run(2, stage_history=initial_history + new_history)) == 18
    joined_rows = write_and_run(
        5, prediction_log=[*predictions, predictions[0] | {"win_probability": 0.25}]
    )
    assert len(joined_rows) == len(set(joined_rows)) == 20
