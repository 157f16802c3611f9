"""Season lookups in the provider's catalog, and manifests of each season's landed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, explode, lit, min_by

from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import FILE_KINDS, file_path, extract_path_ids
from pitchframe.operators.records import flatten_matches
from pitchframe.schema import SEASON, Landing


class UnknownSeason(LookupError):
    """Raised when no catalog entry matches the requested names. `available` holds all labels, untruncated."""

    def __init__(
        self,
        label: str,
        available: DataFrame,
        location: str = "this error's attribute 'available'",
    ):
        super().__init__(
            f"No season '{label}' in the catalog. All labels to choose from are in {location}"
        )
        self.label, self.available = label, available


def competition_lookup(competitions: DataFrame) -> DataFrame:
    """Return each distinct competition and season name pair with its label and first entry's ids, sorted by label."""
    named_entries = competitions.dropna(subset=["competition_name", "season_name"])
    lookup = named_entries.groupBy("competition_name", "season_name").agg(
        concat_ws(" | ", "competition_name", "season_name").alias("label"),
        *(min_by(name, "entry_no").alias(name) for name in SEASON),
        count("*").alias("n_entries"),
    )
    return lookup.orderBy("label")


def competition_catalog(competitions: DataFrame) -> DataFrame:
    """Return the sorted, distinct labels of the available seasons."""
    return competition_lookup(competitions).select("label").distinct().orderBy("label")


def resolve_seasons(
    competitions: DataFrame, names: tuple[str, str] | None = None
) -> DataFrame:
    """Return the ids of all seasons in the catalog, or of the one with the given competition and season names."""
    seasons = competition_lookup(competitions)
    if names is not None:
        seasons = seasons.where(
            (col("competition_name") == names[0]) & (col("season_name") == names[1])
        )
        if seasons.isEmpty():
            raise UnknownSeason(" | ".join(names), competition_catalog(competitions))
    return seasons.select(*SEASON).dropna().distinct()


def season_manifest(seasons: DataFrame, landing: Landing) -> DataFrame:
    """List each season's required files and whether they are `present`.

    A season requires its matches file and, once that is readable, the events and lineups files of every match in it.
    """
    season_files = seasons.select(
        *SEASON, file_path(lit("matches"), *SEASON).alias("file_path")
    )
    listed_matches = (
        flatten_matches(landing.matches)
        .select("file_path", "match_id")
        .dropna()
        .distinct()
    )
    match_files = (
        listed_matches.join(season_files, "file_path")
        .withColumn("kind", explode(lit(["events", "lineups"])))
        .withColumn("file_path", file_path(col("kind"), "match_id"))
    )
    required_files = season_files.withColumn("kind", lit("matches")).unionByName(
        match_files, allowMissingColumns=True
    )
    landed_paths = (
        df.selectExpr(f"'{kind}' AS kind", "file_path", "true AS landed")
        for kind, df in zip(FILE_KINDS, landing)
    )
    return required_files.join(
        union_all(landed_paths).distinct(), ["kind", "file_path"], "left"
    ).selectExpr(
        *SEASON, "file_path", "kind", "match_id", "landed IS NOT NULL AS present"
    )


def loadable_matches(landing: Landing) -> DataFrame:
    """Return the match records a load will attempt: those with a landed events file. Event content is not read."""
    landed_match_ids = landing.events.select(
        extract_path_ids("events")[0].alias("match_id")
    ).distinct()
    return flatten_matches(landing.matches).join(
        landed_match_ids, "match_id", "left_semi"
    )
