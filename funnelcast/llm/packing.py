"""Best-fit-decreasing sequence packing, planned from a length histogram (based on Krell et al., 2021).

Pieces of equal length are interchangeable, so the planner needs only their counts and processes whole ranges of
equally full sequences at once. Each piece is then assigned a slot by its rank among pieces of the same length.
The result matches global best-fit-decreasing packing, without any single task reading all the pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import DataQualityError
from funnelcast.llm.batches import in_small_batches
from funnelcast.llm.lookups import unused_column_name
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import create_local_df, stored


class SlotRange(NamedTuple):
    """A rank range of equal-length pieces, assigned to consecutive sequences ``per_sequence`` at a time."""

    slot_length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


@in_small_batches
def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence. Sequences are filled contiguously from 0.

    Every row gets its own slot, including duplicates. Pieces of equal length are ordered by a hash of their
    columns, so results are deterministic. Rows whose length is null or below 1 use no capacity and get nulls; a
    length above ``capacity`` raises ``DataQualityError``. Other columns are preserved, but existing ``sequence_id``
    and ``offset`` columns are replaced. Empty input yields empty output.
    """
    length = F.col(length_column).cast("bigint")
    nested_df = stored(
        pieces.select(
            F.struct("*").alias("piece"),
            F.when(length > 0, F.least(length, F.lit(capacity + 1))).alias("length"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(
        nested_df.filter("length IS NOT NULL").groupBy("length").count().collect()
    )
    if capacity + 1 in histogram:
        raise DataQualityError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity}; cut them first"
        )
    slots = [slot._asdict() for slot in plan_slots(histogram, capacity)]
    plan_df = create_local_df(
        pieces.sparkSession,
        slots,
        ", ".join(f"{field} bigint" for field in SlotRange._fields),
    )
    hashed_df = nested_df.withColumn("draw", F.xxhash64(F.to_json("piece")))
    ranked_df = with_running_totals(
        hashed_df, ["length"], ["draw", "serial"], {"count": "1"}
    )
    join_condition = F.expr(
        "length = slot_length AND count > first_rank AND count <= end_rank"
    )
    slot_column = unused_column_name(pieces, "_place")
    assigned_df = ranked_df.join(
        F.broadcast(plan_df), join_condition, "left"
    ).selectExpr(
        "piece.*",
        f"""struct(
            first_sequence + (count - 1 - first_rank) DIV per_sequence AS sequence_id,
            first_offset + (count - 1 - first_rank) % per_sequence * length AS offset
        ) AS {slot_column}""",
    )
    return assigned_df.withColumns(
        {name: F.col(slot_column)[name] for name in ("sequence_id", "offset")}
    ).drop(slot_column)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit-decreasing bin packing on a length histogram.

    Each length adds at most two sequence ranges, and filling a range at least halves its free space. The plan
    therefore has O(capacity log capacity) rows, regardless of the number of pieces.
    """
    ranges: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free space, first sequence, sequence count) tuples
    if total := sum(histogram.values()):
        ranges.append((capacity, 0, total))
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            free_space, first_sequence, available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + used * per_sequence,
                per_sequence,
                first_sequence,
                capacity - free_space,
            )
            rank += used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_sequence, used))
            if used < available:
                insort(ranges, (free_space, first_sequence + used, available - used))
