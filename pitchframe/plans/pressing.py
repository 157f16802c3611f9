"""Incrementally refresh the published PPDA table, reading only the events of newly loaded matches."""

from pyspark.sql import DataFrame

from pitchframe.operators.pressing import count_pressing_by_side, aggregate_team_totals
from pitchframe.sources.published import PublishedTables, Replace
from pitchframe.sources.store import MATCH_KEY
from pitchframe.workspace import checkpoint


def refresh_ppda(
    matches: DataFrame, events: DataFrame, output: PublishedTables
) -> DataFrame:
    """Recompute and upsert `side_counts` for the given matches, and publish the updated `teams` table.

    Pass the whole store on the first run and only newly loaded matches afterwards. The refresh is idempotent.
    Returns the `teams` table, where `ppda` is null if a total is 0.
    """
    new_counts = checkpoint(count_pressing_by_side(matches, events, "team"))
    merged_counts = new_counts
    if "side_counts" in output:
        merged_counts = (
            output.read("side_counts")
            .join(new_counts, "match_id", "left_anti")
            .unionByName(new_counts)
        )
    output.commit(
        {
            "side_counts": Replace(new_counts, MATCH_KEY),
            "teams": aggregate_team_totals(merged_counts),
        }
    )
    return output.read("teams")


def compare_ppda(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the previous PPDA onto the `after` totals, dropping teams whose PPDA is null in both tables."""
    previous = before.selectExpr("team", "ppda AS ppda_before")
    joined = after.withColumnRenamed("ppda", "ppda_after").join(
        previous, "team", "left"
    )
    with_ppda = joined.dropna(how="all", subset=["ppda_before", "ppda_after"])
    return with_ppda.select(
        "team", "matches", "opp_passes", "def_actions", "ppda_before", "ppda_after"
    )
