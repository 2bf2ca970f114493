"""Atomic publishing of scoring runs as numbered releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import SettingsError
from funnelcast.functions.numeric import double
from funnelcast.operators.monitoring import deduplicate_daily_entries
from funnelcast.operators.ordering import with_rank
from funnelcast.operators.score_reports import RANKING_ORDER
from funnelcast.plans.run import Run
from funnelcast.runtime import run_concurrently, temporary_folder, union_all
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources import files
from funnelcast.sources.csv_files import write_csv
from funnelcast.sources.releases import Release, Releases
from funnelcast.sources.schemas import require_columns

_SCORE_COLUMNS = ("model_used", "model_trained_at", "win_probability", "raw_score")


class ScoreReleases:
    """Score releases in a directory, retaining the latest ``keep``.

    Each release contains ``scores`` (Parquet, partitioned by model) and ``ranking`` (the same rows as CSV, by rank).
    A probability above ``threshold`` predicts a win.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep: int = 3, threshold: float = 0.5
    ) -> None:
        self.releases = Releases(spark, folder, "the scores", keep)
        self._spark = spark
        self._threshold = threshold

    def publish(self, scores: DataFrame, run_date: date) -> Release:
        """Publish the ``scores`` for ``run_date`` as the current release. Expects one row per deal.

        Republishing the current run is a no-op, and publishing an older run raises ``SettingsError``.
        """
        require_columns(
            scores.columns, ["opportunity_id", *_SCORE_COLUMNS], "the scores"
        )
        current = self.releases.current()
        if current and str(run_date) < current.name:
            raise SettingsError(
                f"the run of {run_date} is older than the current release, which is of {current.name}"
            )

        def write_release(path: str) -> dict[str, str]:
            ranked = self.ranking(scores, run_date, current)
            run_concurrently(
                lambda: ranked.selectExpr("*", "model_used AS model").write.parquet(
                    f"{path}/scores", None, "model"
                ),
                lambda: write_csv(ranked, f"{path}/ranking"),
            )
            return {"columns": ranked.schema.toNullable().toDDL()}

        return self.releases.publish(write_release, str(run_date))

    def read(self, number: int | None = None) -> DataFrame:
        """Read the scores of a retained release (default: the current one). Raises for any other number."""
        return self._scores(self.releases.get(number))

    def ranking(
        self, scores: DataFrame, run_date: date, previous: Release | None
    ) -> DataFrame:
        """Build a release's ranked rows. ``outcome_since`` is carried forward, so it survives release expiry."""
        outcome_expr = f"IF(win_probability > {double(self._threshold)}, 'Win', 'Lose') AS predicted_outcome"
        df = scores.selectExpr(
            "opportunity_id",
            f"DATE '{run_date}' AS scored_at",
            *_SCORE_COLUMNS,
            outcome_expr,
        )
        since_expr = "scored_at"
        columns = df.columns
        join_keys = ["opportunity_id", "predicted_outcome"]
        if previous:
            df = df.join(
                self._scores(previous).select(*join_keys, "outcome_since"),
                join_keys,
                "left",
            )
            since_expr = "coalesce(outcome_since, scored_at)"
        ranked = with_rank(
            df.selectExpr(*columns, f"{since_expr} AS outcome_since"), RANKING_ORDER
        )
        return ranked.select(*columns, "rank", "outcome_since")

    def _scores(self, release: Release) -> DataFrame:
        return (
            self._spark.read.schema(release.notes["columns"])
            .parquet(f"{release.path}/scores")
            .drop("model")
        )


def publish_score_releases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, keep: int = 3
) -> DataFrame:
    """Publish each run in the prediction log as an atomic release.

    Writes ``releases`` incrementally, resuming after the current release, and returns the rows of the latest ``keep``
    releases: each deal's score, rank, and the date since which every release has predicted the same outcome for it.
    """
    run = Run(spark, data_dir, settings)
    score_releases = ScoreReleases(
        spark, run.path("releases"), keep, settings.thresholds.win_probability
    )
    prediction_log = run.table("prediction_log")
    current = score_releases.releases.current()
    entries = deduplicate_daily_entries(
        prediction_log.filter(
            f"scored_at > DATE '{current.name}'" if current else "scored_at IS NOT NULL"
        )
    )
    with temporary_folder(spark, "runs") as staging_dir:
        # Stage the log by date so that it is scanned once and each release reads only its own partition.
        entries.hint("rebalance", "scored_at").write.partitionBy("scored_at").parquet(
            staging_dir
        )
        for partition in (
            name
            for name in files.children(spark, staging_dir)
            if name.startswith("scored_at=")
        ):
            scores = spark.read.schema(entries.drop("scored_at").schema).parquet(
                f"{staging_dir}/{partition}"
            )
            score_releases.publish(
                scores, date.fromisoformat(partition.removeprefix("scored_at="))
            )

    def with_release_metadata(
        df: DataFrame, number: int, is_current: bool
    ) -> DataFrame:
        leading_columns = [
            f"{number} AS release",
            "opportunity_id",
            "scored_at",
            f"{is_current} AS is_current",
        ]
        return df.selectExpr(*leading_columns, "* EXCEPT (opportunity_id, scored_at)")

    if not (numbers := [release.number for release in score_releases.releases.kept()]):
        return with_release_metadata(
            score_releases.ranking(entries, settings.today, None), 0, False
        )
    return union_all(
        *(
            with_release_metadata(
                score_releases.read(number), number, number == numbers[-1]
            )
            for number in numbers
        )
    )
