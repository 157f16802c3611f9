"""Team performance queries: pressing, season tables, event sequences and possession value."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import links, possession, pressing, ratings, seasons, sides
from pitchframe.operators.scorecards import match_scorecard
from pitchframe.operators.tallies import count_check_failures
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans.pressing import compare_ppda, refresh_ppda
from pitchframe.plans.views import register_ppda_view
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.workspace import run_concurrently, new_scratch_path, temporary_stages


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    return sides.team_matches(DataFolder(spark, data_dir).matches)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches played per team name."""
    return sides.team_games(DataFolder(spark, data_dir).matches)


def opponent_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open-play passes that each team allowed in the pressing zone."""
    data = DataFolder(spark, data_dir)
    return pressing.opponent_passes(data.matches, data.events)


def defensive_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's defensive actions in the pressing zone."""
    data = DataFolder(spark, data_dir)
    return pressing.defensive_actions(data.matches, data.events)


def team_ppda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's passes allowed per defensive action. The table also becomes the view `analytics_team_ppda`."""
    data = DataFolder(spark, data_dir)
    return register_ppda_view(data.matches, data.events)


def ppda_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PPDA per match, team and period."""
    data = DataFolder(spark, data_dir)
    return pressing.ppda_by_period(data.matches, data.events)


def ppda_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by PPDA within each season."""
    data = DataFolder(spark, data_dir)
    return pressing.ppda_ranking(data.matches, data.events)


def adjusted_ppda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's match PPDA relative to the PPDA its opponent usually faces."""
    data = DataFolder(spark, data_dir)
    return pressing.adjusted_ppda(data.matches, data.events)


def ppda_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's PPDA over a rolling window of its last five matches."""
    data = DataFolder(spark, data_dir)
    return pressing.ppda_rolling_form(data.matches, data.events)


def ppda_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store's pressing counts, refresh them for the loaded matches only, and compare PPDA before and after."""
    data = DataFolder(spark, data_dir)
    ppda_tables = PublishedTables(spark, new_scratch_path(spark, "ppda"))
    with temporary_stages(spark):
        previous_ppda, batch = run_concurrently(
            spark,
            lambda: refresh_ppda(data.matches, data.events, ppda_tables),
            lambda: assess_batch(data.landing, data.events, pressing.EVENT_COLUMNS),
        )
        incoming = batch.incoming(data.matches)
        return compare_ppda(
            previous_ppda, refresh_ppda(incoming.matches, incoming.events, ppda_tables)
        )


def ppda_on_validated_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's PPDA on all matches and on those passing every check, to measure the impact of bad data."""
    tables = DataFolder(spark, data_dir).tables
    scorecard = match_scorecard(tables.matches, count_check_failures(tables))
    return pressing.compare_all_and_validated_ppda(
        tables.matches, tables.events, scorecard
    )


def pressing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's pressing and exposure to pressing, jointly adjusted for all opponents."""
    data = DataFolder(spark, data_dir)
    return ratings.pressing_ratings(data.matches, data.events)


def ppda_versus_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between PPDA and points per match for each competition."""
    data = DataFolder(spark, data_dir)
    return seasons.ppda_versus_results(data.matches, data.events)


def team_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results, PPDA and xG per season."""
    return seasons.team_season_report(DataFolder(spark, data_dir).tables)


def related_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked events into passages of play."""
    return links.related_event_groups(DataFolder(spark, data_dir).events)


def shot_buildup_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shot back to the start of its buildup."""
    return links.shot_buildup_chains(DataFolder(spark, data_dir).events)


def possession_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the xG that possession in each pitch zone eventually yields."""
    return possession.possession_value_grid(DataFolder(spark, data_dir).events)


def player_possession_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone values at the start and end of each player's completed passes and carries."""
    return possession.player_possession_value(DataFolder(spark, data_dir).events)
