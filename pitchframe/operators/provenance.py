"""Per-match source digests for change detection, so that incremental loads can skip unchanged matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, struct, to_json, xxhash64

from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import extract_path_ids
from pitchframe.operators.merge import UPDATABLE_COLUMNS
from pitchframe.schema import Landing


def compute_source_digests(
    listings: DataFrame, landing: Landing, xg_key: str
) -> DataFrame:
    """Compute a `source` digest per listed match, covering every input that could affect a reload.

    It hashes the current lineups and events delivery metadata, the xG key, listing validity and the last listing's
    updatable columns. Adding a match to a season file thus changes no other digest. No event or lineup content is read.
    """

    def select_deliveries(kind: str) -> DataFrame:
        delivery = struct("landed_at", "delivery_id").alias(kind)
        return getattr(landing, kind).select(
            extract_path_ids(kind)[0].alias("match_id"), delivery
        )

    listing_inputs = listings.selectExpr(
        "match_id",
        "struct(file_path, pos) AS place",
        f"struct({', '.join(UPDATABLE_COLUMNS)}) AS result",
        "size(missing) + size(malformed) = 0 AS is_valid",
    )
    digest_fields = expr(
        "struct(max(lineups), max(events), bool_and(is_valid), max_by(result, place))"
    )
    digest = xxhash64(lit(xg_key), to_json(digest_fields)).alias("source")
    inputs = union_all(
        [listing_inputs, select_deliveries("lineups"), select_deliveries("events")]
    ).where("match_id IS NOT NULL")
    return (
        inputs.groupBy("match_id")
        .agg(digest, count("place").alias("n"))
        .where("n > 0")
        .drop("n")
    )
