"""A directory of Parquet input tables, each stored at `<name>.parquet` as a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchframe import session
from pitchframe.schema import (
    COMPETITIONS,
    DELIVERIES,
    EVENTS,
    LINEUPS,
    MATCHES,
    WITHDRAWALS,
    Landing,
    Tables,
)
from pitchframe.sources.store import MatchStore

INPUT_TABLES = {
    "stored_matches": MATCHES,
    "stored_lineups": LINEUPS,
    "stored_events": EVENTS,
    "match_files": DELIVERIES,
    "lineup_files": DELIVERIES,
    "event_files": DELIVERIES,
    "competitions": COMPETITIONS,
    "withdrawn_matches": WITHDRAWALS,
}


@dataclass(frozen=True)
class DataFolder:
    """Reads input tables with their declared schemas. Only the tables that a job reads need to exist.

    `root` can also point to a match store, for jobs that read only matches, lineups and events.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        session.configure_session(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name].ddl).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Stream the table's existing and newly added files. Any backlog is processed in bounded micro-batches."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name].ddl).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    @property
    def matches(self) -> DataFrame:
        return self._stored("matches")

    @property
    def lineups(self) -> DataFrame:
        return self._stored("lineups")

    @property
    def events(self) -> DataFrame:
        return self._stored("events")

    @property
    def tables(self) -> Tables:
        return Tables(self.matches, self.lineups, self.events)

    @property
    def landing(self) -> Landing:
        return Landing(
            self.read("match_files"),
            self.read("lineup_files"),
            self.read("event_files"),
        )

    def _stored(self, name: str) -> DataFrame:
        store = MatchStore(self.spark, self.root)
        return store.table(name) if store.version else self.read(f"stored_{name}")
