"""Tests for file, table and log I/O: lossless round trips and idempotent writes."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from funnelcast.errors import (
    DataQualityError,
    MissingColumnsError,
    MissingInputError,
    SettingsError,
)
from funnelcast.runtime import collect_bounded, get_checkpoint_dir, stored
from funnelcast.settings import Settings
from funnelcast.sources.csv_files import NULL_VALUES, read_csv, write_csv
from funnelcast.sources.logs import AppendLog, KeyedTable
from funnelcast.sources.tables import (
    read_source,
    read_table,
    overwrite_partitions,
    repartition_small_input,
    write_table,
)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def inject_failure(df):
    return df.filter("assert_true(rand() > 2, 'disk full') IS NULL")


def test_csv_round_trip_preserves_special_characters_precision_and_ntz_timestamps(
    spark, frame, tmp_path
):
    # Synthetic edge cases for CSV quoting, escaping and whitespace.
    texts = [
        "a,b",
        '"',
        '""x"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "\n",
    ]
    texts += [" pad\t", "#note", "春 é", " NA"]
    dst_gap_timestamp = datetime(2026, 9, 27, 2, 30, 0, 123456)
    schema = {
        "id": "bigint",
        "text": "string",
        "amount": "double",
        "closed": "timestamp_ntz",
    }
    rows = [
        (2**62 + n, text, 1e-7 / 3**n, dst_gap_timestamp)
        for n, text in enumerate([*texts, *NULL_VALUES])
    ]
    write_csv(
        frame(", ".join(map(" ".join, schema.items())), rows).coalesce(1),
        str(tmp_path / "deals"),
    )
    expected = [
        (key, text if text in texts else None, *rest) for key, text, *rest in rows
    ]
    assert collect_sorted(read_csv(spark, str(tmp_path / "deals"), schema)) == expected


def test_read_csv_matches_spreadsheet_columns_by_header(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}INITIATIVE__C,Extra.Note,ACCOUNTID,Closed",
        "Spring,x,12.0,2026-03-01",
        "N/A,y,junk,",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    schema = {"account_id": "bigint", "initiative": "string", "closed": "timestamp_ntz"}
    actual = read_csv(
        spark, str(tmp_path / "export.csv"), schema, keep_extra=True
    ).collect()
    assert list(map(tuple, actual)) == [
        (12, "Spring", datetime(2026, 3, 1), "x"),
        (None, None, None, "y"),
    ]
    with pytest.raises(MissingColumnsError, match="amount, sector"):
        read_csv(
            spark,
            str(tmp_path / "export.csv"),
            schema | {"amount": "double", "sector": "string"},
        )


def test_empty_report_overwrites_previous_output_and_keeps_header(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path / "report"))
    write_csv(spark.range(5).filter("id < 0"), str(tmp_path / "report"))
    assert [
        part_file.read_text() for part_file in (tmp_path / "report").glob("*.csv")
    ] == ["id\n"]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_do_not_overwrite_unmanaged_files(spark, tmp_path, write):
    (tmp_path / "closed.csv").write_text("kept")
    for target in (tmp_path, tmp_path / "closed.csv"):
        with pytest.raises(SettingsError, match="no job wrote"):
            write(spark.range(1), str(target))
    assert (tmp_path / "closed.csv").read_text() == "kept"


@pytest.mark.parametrize("source_format", ["parquet", "orc", "csv", "catalog"])
def test_read_source_enforces_schema_for_all_formats(
    spark, frame, tmp_path, source_format
):
    accounts_df = frame(
        "note string, BILLING_STATE string, account_id int", [("extra", "Ohio", 7)]
    )
    location = "default" if source_format == "catalog" else str(tmp_path)
    if source_format == "catalog":
        accounts_df.write.saveAsTable("accounts")
    else:
        accounts_df.write.save(
            f"{location}/accounts.{source_format}", source_format, header=True
        )
    settings = Settings(source_format=source_format)
    df = read_source(spark, location, "accounts", settings)
    assert df.dtypes == [
        ("account_id", "bigint"),
        ("billing_state", "string"),
    ] and collect_sorted(df) == [(7, "Ohio")]
    with pytest.raises(MissingColumnsError, match="region, tier"):
        read_source(
            spark, location, "accounts", settings, {"region": "string", "tier": "int"}
        )
    with pytest.raises(MissingInputError):
        read_source(spark, location, "contacts", settings)


def test_repartitions_small_files_but_not_tiny_files(spark, tmp_path):
    for name, num_rows in (("tiny", 10), ("small", 300_000)):
        path = str(tmp_path / name)
        spark.range(num_rows, numPartitions=1).selectExpr(
            "xxhash64(id) AS id"
        ).write.parquet(path)
        (part_file,) = (tmp_path / name).glob("*.parquet")
        num_partitions = repartition_small_input(
            spark.read.parquet(path), str(part_file), "id"
        ).rdd.getNumPartitions()
        assert (num_partitions > 1) == (
            name == "small" and spark.sparkContext.defaultParallelism > 2
        )


def test_overwrite_clears_stale_partitions_and_distinguishes_empty_from_missing(
    spark, frame, tmp_path
):
    path = str(tmp_path / "table")
    partitions = {"model": ["a", "b"]}
    write_table(frame("n int, model string", [(1, "a"), (2, "b")]), path, partitions)
    write_table(frame("n int, model string", [(3, "a")]), path, partitions)
    assert collect_sorted(read_table(spark, path, "table")) == [(3, "a")]
    assert read_table(spark, path, "table", model="b").isEmpty()
    with pytest.raises(MissingInputError):
        read_table(spark, path, "table", model="c")


def test_overwrite_partitions_preserves_other_partitions(spark, frame, tmp_path):
    path = str(tmp_path / "table")
    overwrite_partitions(
        frame("n int, month int", [(1, 1), (2, 2), (3, 3)]), path, "month", [1, 2, 3]
    )
    assert collect_sorted(
        overwrite_partitions(
            frame("n int, month int", [(20, 2)]), path, "month", [2, 3]
        )
    ) == [(20, 2)]
    assert collect_sorted(spark.read.parquet(path)) == [(1, 1), (20, 2)]


def test_append_log_ignores_duplicate_and_uncommitted_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"))
    with pytest.raises(MissingInputError):
        log.read()
    assert log.append(spark.range(2), "monday") and not log.append(
        spark.range(9), "monday"
    )
    log.append(spark.range(50, 60), "tuesday")
    (tmp_path / "log" / "batch=tuesday" / "_SUCCESS").unlink()
    assert collect_sorted(log.read()) == [(0,), (1,)]
    assert log.append(spark.range(1), "tuesday") and collect_sorted(log.read()) == [
        (0,),
        (0,),
        (1,),
    ]
    with pytest.raises(SettingsError):
        log.append(spark.range(1), "../elsewhere")


def test_upsert_merges_by_key_across_failures_replays_and_compaction(
    spark, frame, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        ["deal"],
        {"n": "sum", "last": "max"},
        rewrite_every=2,
    )
    batches = {
        "a": [(1, 1, 5), (1, 1, 6)],
        "b": [(1, 1, 2), (2, 4, 9)],
        "c": [(3, 1, 1)],
        "d": [(2, 1, 10)],
    }
    batches = {
        batch_id: frame("deal int, n bigint, last int", rows)
        for batch_id, rows in batches.items()
    }
    table.upsert(batches["a"], "a")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(inject_failure(stored(batches["b"])), "b")
    assert [table.upsert(batches[batch_id], batch_id) for batch_id in "bcdb"] == [
        True,
        True,
        True,
        False,
    ]
    assert table.batches() == list("abcd")
    assert collect_sorted(table.read()) == [(1, 3, 6), (2, 5, 10), (3, 1, 1)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert (
        spark.conf.get("spark.checkpoint.dir", checkpoint_dir).rstrip("/")
        == checkpoint_dir
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in stored(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(DataQualityError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
