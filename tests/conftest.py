"""Shared fixtures: a Spark session, sample tables, and helpers to build DataFrames and run jobs concurrently."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from funnelcast.cli import all_jobs
from funnelcast.runtime import create_local_df
from funnelcast.session import JVM_OPTIONS, SINGLE_MACHINE_TUNING, build_session
from tests.comparing import run_reference_sql
from tests.sample_tables import write_dirty_copy

# The sample data fits in one task. Disable partition coalescing and auto broadcast joins to mimic large inputs.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Tests run most code only once, so the JVM's optimising JIT compiler would only waste CPU.
            JVM_OPTIONS: f"{SINGLE_MACHINE_TUNING[JVM_OPTIONS]} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one far from UTC with daylight saving.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    return write_dirty_copy(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, rows):
        columns = StructType.fromDDL(ddl).names
        return create_local_df(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], ddl
        )

    return create_df


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="module")
def like_a_cluster(configured):
    with configured(CLUSTER_LIKE_CONF):
        yield


class JobOutputs:
    """Job results and the corresponding reference SQL results for one input directory."""

    def __init__(self, data_dir: str, results: dict[str, Future]) -> None:
        self._results = results
        self.stated_table = cache(lambda name: run_reference_sql(data_dir, name))

    def job_table(self, name: str) -> pa.Table:
        return self._results[name].result()

    def job(self, name: str) -> pd.DataFrame:
        return self.job_table(name).to_pandas()

    def stated(self, name: str) -> pd.DataFrame:
        return self.stated_table(name).to_pandas()


@pytest.fixture(scope="session")
def run_side_by_side(spark):
    """Run jobs concurrently, since they mostly wait on small inputs. Failures are raised in each job's own test."""

    def run_jobs(
        names,
        data_dir: str,
        call=lambda job, spark, data_dir: job(spark, data_dir),
        jobs=all_jobs,
    ) -> JobOutputs:
        def run_job(name: str) -> pa.Table:
            return call(jobs()[name], spark, data_dir).toArrow()

        with ThreadPoolExecutor(5) as pool:
            futures = {name: pool.submit(run_job, name) for name in names}
        return JobOutputs(data_dir, futures)

    return run_jobs
