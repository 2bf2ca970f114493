"""Export validation that keeps duplicate deals and invalid labels out of the models."""

from pyspark.sql import DataFrame

from funnelcast.functions.sql import aliased_columns
from funnelcast.runtime import union_all

_VALID_LABEL_CONDITIONS = {
    "closed": "(label_won IS NOT NULL AND label_won IN (0, 1))",
    "open": "true",
}


def find_duplicate_ids(export: DataFrame) -> DataFrame:
    """Return the IDs that occur more than once. Only the ID column is read and shuffled."""
    return (
        export.groupBy("opportunity_id")
        .count()
        .filter("count > 1")
        .select("opportunity_id")
    )


def filter_valid_rows(
    export: DataFrame, kind: str, duplicate_ids: DataFrame
) -> DataFrame:
    """Return rows whose ID is not in ``duplicate_ids`` and, for the closed export, whose label is 0 or 1."""
    return export.filter(_VALID_LABEL_CONDITIONS[kind]).join(
        duplicate_ids, "opportunity_id", "left_anti"
    )


def with_rejection_reason(
    export: DataFrame, kind: str, duplicate_ids: DataFrame
) -> DataFrame:
    """Add ``rejection_reason``, which is null for valid rows. Every row with a duplicate ID is rejected."""
    reasons = f"concat_ws(', ', _repeated, IF({_VALID_LABEL_CONDITIONS[kind]}, NULL, 'bad_label'))"
    flagged = export.join(
        duplicate_ids.selectExpr("opportunity_id", "'repeated_id' AS _repeated"),
        "opportunity_id",
        "left",
    )
    return flagged.selectExpr(
        "* EXCEPT (_repeated)", f"nullif({reasons}, '') AS rejection_reason"
    )


def summarize_validation(exports: dict[str, DataFrame]) -> DataFrame:
    """Summarize row counts and rejections by reason for each non-empty export."""
    combined = union_all(
        *(
            export.selectExpr(
                f"'{kind}' AS export_kind",
                "opportunity_id",
                f"{_VALID_LABEL_CONDITIONS[kind]} AS usable",
            )
            for kind, export in exports.items()
        )
    )
    rejected_count = "sum(IF(copies > 1, copies, bad_labels))"
    return (
        combined.groupBy("export_kind", "opportunity_id")
        .agg(*aliased_columns(copies="count(*)", bad_labels="count_if(NOT usable)"))
        .selectExpr("*", "count(*) OVER (PARTITION BY opportunity_id) > 1 AS in_both")
        .groupBy("export_kind")
        .agg(
            *aliased_columns(
                n_rows="sum(copies)",
                n_deals="count(*)",
                duplicate_rows="sum(copies) - count(*)",
                bad_label_rows="sum(bad_labels)",
                rejected_rows=rejected_count,
                valid_rows=f"sum(copies) - {rejected_count}",
                deals_in_both="count_if(in_both)",
                passed=f"{rejected_count} = 0",
            )
        )
    )
