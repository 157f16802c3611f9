"""Feed monitoring jobs: daily delivery volume, and which matches have both their event and lineup files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.numbers import total
from pitchframe.functions.paths import is_invalid_path, extract_path_ids
from pitchframe.operators.documents import with_elements
from pitchframe.sources.published import Replace
from pitchframe.sources.store import MATCH_KEY
from pitchframe.streaming.sink import publish_stream


def daily_deliveries(
    event_files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update `days` with counts of deliveries, invalid paths, unreadable files and events per landing day.

    File contents are reduced to a count before the shuffle, and the state holds only delivery ids and daily sums.
    """
    file_stats = with_elements(event_files).select(
        "delivery_id",
        col("landed_at").cast("date").alias("landing_day"),
        is_invalid_path("events").alias("is_stray"),
        array_size("elements").alias("size"),
    )
    daily_counts = (
        file_stats.dropDuplicates(["delivery_id"])
        .groupBy("landing_day")
        .agg(
            expr("count(*) AS deliveries"),
            expr("count_if(is_stray) AS stray"),
            expr("count_if(NOT is_stray AND size IS NULL) AS unreadable"),
            total(expr("IF(is_stray, 0, size)")).alias("n_events"),
        )
    )
    return publish_stream(
        daily_counts,
        root,
        lambda batch, _: {"days": Replace(batch, ("landing_day",))},
        every,
    )


def match_readiness(
    event_files: DataFrame, lineup_files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update `readiness` with each match's first event and lineup deliveries and the time between them.

    Unlike a stream-stream join, aggregating the union emits incomplete matches immediately and needs no watermark.
    """

    def select_arrivals(files: DataFrame, kind: str) -> DataFrame:
        delivery = struct("landed_at", "delivery_id").alias(kind)
        return files.where(~is_invalid_path(kind)).select(
            extract_path_ids(kind)[0].alias("match_id"), delivery
        )

    arrivals = select_arrivals(event_files, "events").unionByName(
        select_arrivals(lineup_files, "lineups"), allowMissingColumns=True
    )
    first_arrivals = arrivals.groupBy("match_id").agg(
        F.min("events").alias("events"), F.min("lineups").alias("lineups")
    )
    readiness = first_arrivals.selectExpr(
        "match_id",
        "events.delivery_id AS events_delivery_id",
        "lineups.delivery_id AS lineups_delivery_id",
        "CASE WHEN events IS NULL THEN 'no_events' WHEN lineups IS NULL THEN 'no_lineups' ELSE 'ready' END AS state",
        "bigint(abs(events.landed_at - lineups.landed_at)) AS wait_seconds",
    )
    return publish_stream(
        readiness,
        root,
        lambda batch, _: {"readiness": Replace(batch, MATCH_KEY)},
        every,
    )
