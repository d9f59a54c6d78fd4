"""Split a stored feed into batches by arrival time for backfills and replays."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_into_time_batches(
    df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` non-overlapping batches that cover its time range in equal intervals."""
    timestamp = col(time_column)
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    if min_time is None:
        return [df]
    boundaries = [
        lit(str(min_time + (max_time - min_time) * index / num_batches)).cast(
            "timestamp_ntz"
        )
        for index in range(1, num_batches)
    ]
    start_conditions = [
        lit(True),
        *[timestamp >= boundary for boundary in boundaries],
        lit(False),
    ]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(start_conditions)
    ]
