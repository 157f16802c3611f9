"""Load landed files into the match store in a single commit, writing only the seasons with changed matches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, struct

from pitchframe.functions.frames import union_all
from pitchframe.operators.constraints import Records
from pitchframe.operators.documents import filter_files_by_match
from pitchframe.operators.merge import keep_matches
from pitchframe.operators.provenance import compute_source_digests
from pitchframe.operators.records import get_session_xg_key
from pitchframe.operators.verdicts import (
    IS_REJECTED,
    Batch,
    assess_batch,
    revalidate_batch,
)
from pitchframe.schema import PROMOTED_EVENTS, Landing, Tables
from pitchframe.sources.published import Changes, Replace
from pitchframe.sources.store import MATCH_KEY, MatchStore
from pitchframe.workspace import stage, temporary_stages

# Selects the verdicts of matches written by a completed load, unless a quality gate blocked them.
WAS_WRITTEN = "status = 'loaded' AND NOT unchanged"

# Table where a stopped strict load saves the parsed events of valid matches that are still pending.
_PENDING_EVENTS_TABLE = "waiting_events"


class LoadStopped(Exception):
    """Raised when a strict load reaches a rejected match. Matches listed before it are already committed."""

    def __init__(self, verdict: Row):
        listing = verdict.first_listing
        super().__init__(
            f"Match {verdict.match_id} ({listing.file_path}, position {listing.pos}): {verdict.status}"
        )
        self.verdict = verdict


class Release(NamedTuple):
    """Quality gate result: the approved match ids, and audit tables to write in the same commit."""

    match_ids: DataFrame
    evidence: Changes


QualityGate = Callable[[Tables, MatchStore], Release]


class Parsed(NamedTuple):
    """The files of `landing`, parsed with `xg_key` and validated against an empty store."""

    landing: Landing
    xg_key: str
    batch: Batch


@contextmanager
def parsed_once(landing: Landing, xg_key: str) -> Iterator[Parsed]:
    """Parse and validate the landed files once for all loads in the block. Pass the first load's `xg_key`."""
    spark = landing.events.sparkSession
    with temporary_stages(spark):
        batch = assess_batch(
            landing, PROMOTED_EVENTS.empty(spark), PROMOTED_EVENTS.columns, xg_key
        )
        yield Parsed(landing, xg_key, batch)


def ingest(
    landing: Landing,
    store: MatchStore,
    strict: bool = False,
    xg_key: str | None = None,
    gate: QualityGate | None = None,
    parsed: Parsed | None = None,
) -> DataFrame:
    """Load the latest landed files into `store` and return the verdict (load status) of every listed match.

    A loaded match's lineups and events are fully replaced by those in its files. A match already loaded from the same
    files and listings is marked `unchanged` and is not parsed or written again. A rejected match keeps its stored rows,
    is recorded with its rejection reasons in the store's `quarantine` table, and is retried in each later batch.

    `xg_key` is the key of the provider's xG in a shot and defaults to the session setting. Changing it marks every
    match as changed. A `gate` receives the candidate matches and decides which are loaded. Loads of the same files
    can share the result of `parsed_once` through `parsed`, even with different xG keys or stores.

    A `strict` load commits the matches listed before the first rejected one and raises LoadStopped, even if a
    lenient load has already quarantined that match. A lenient rerun of the batch resumes from the first run's verdicts,
    leaving the store in the same state as an uninterrupted load. Rerunning a completed batch changes nothing.
    """
    if parsed and parsed.landing is not landing:
        raise ValueError(
            "The parsed files must be those of the landing that is loaded."
        )
    xg_key = get_session_xg_key(store.spark) if xg_key is None else xg_key
    load = _BatchLoad(
        landing,
        store,
        xg_key,
        gate,
        parsed,
        [_fingerprint_deliveries(landing), xg_key, gate and gate.__qualname__],
    )
    if store.note.get("batch") != load.identity:
        load.start(strict)
    if strict and (first_rejected := _find_first_rejected(store.read("verdicts"))):
        raise LoadStopped(first_rejected)
    if not store.note["finished"]:
        load.resume()
    return store.read("verdicts")


@dataclass(frozen=True)
class _BatchLoad:
    """A resumable load of one batch. `identity` is its idempotency key, covering all inputs except the store."""

    landing: Landing
    store: MatchStore
    xg_key: str
    gate: QualityGate | None
    parsed: Parsed | None
    identity: list

    def start(self, strict: bool) -> None:
        """Validate and load the batch, stopping at the first rejected match if `strict`."""
        with temporary_stages(self.store.spark):
            records, verdicts = self._assess()
            rejected = _find_first_rejected(verdicts) if strict else None
            self._commit(
                records,
                verdicts,
                ~is_listed_after(rejected) if rejected else lit(True),
                rejected is None,
            )

    def resume(self) -> None:
        """Load the matches listed after the one that stopped a strict run, reusing their parsed events."""
        verdicts = self.store.read("verdicts")
        commit_filter = is_listed_after(_find_first_rejected(verdicts))
        records = Records.of(
            _filter_landing_by_matches(
                self.landing, verdicts.where(WAS_WRITTEN).where(commit_filter)
            ),
            self.xg_key,
        )
        if _PENDING_EVENTS_TABLE in self.store:
            records = records._replace(events=self.store.read(_PENDING_EVENTS_TABLE))
        with temporary_stages(self.store.spark):
            records = records._replace(listings=stage(records.listings, "listings"))
            self._commit(records, verdicts, commit_filter, finished=True)

    def _assess(self) -> Batch:
        def validate(landing: Landing) -> Batch:
            if self.parsed is None:
                return assess_batch(
                    landing,
                    self.store.table("events"),
                    PROMOTED_EVENTS.columns,
                    self.xg_key,
                )
            if self.parsed.xg_key == self.xg_key and "events" not in self.store:
                return self.parsed.batch
            return revalidate_batch(
                self.parsed.batch, self.store.table("events"), self.xg_key
            )

        if "sources" not in self.store:
            records, verdicts = validate(self.landing)
            return Batch(records, verdicts.withColumn("unchanged", lit(False)))

        stored_digests = self.store.read("sources").join(
            self.store.table("matches"), "match_id", "left_semi"
        )
        new_digests = compute_source_digests(
            Records.of(self.landing).listings, self.landing, self.xg_key
        )
        unchanged = new_digests.join(
            stored_digests, ["match_id", "source"], "left_semi"
        ).selectExpr("match_id", "true AS unchanged")
        unchanged = stage(unchanged, "unchanged-matches")
        # Event ids from skipped files are already in the store, so conflicts with other matches are still detected.
        records, verdicts = validate(
            _filter_landing_by_matches(self.landing, unchanged, "left_anti")
        )
        verdicts = verdicts.join(unchanged, "match_id", "left").fillna(
            False, ["unchanged"]
        )
        verdicts = verdicts.withColumns(
            {
                "status": expr("IF(unchanged, 'loaded', status)"),
                "reasons": expr("IF(unchanged, array(), reasons)"),
            }
        )
        return Batch(records, stage(verdicts, "all-verdicts"))

    def _commit(
        self,
        records: Records,
        verdicts: DataFrame,
        commit_filter: Column,
        finished: bool,
    ) -> None:
        """Commit the changed matches selected by `commit_filter`, with the whole batch's verdicts and its progress."""
        batch = Batch(records, verdicts.where(commit_filter).where("NOT unchanged"))
        incoming = batch.incoming(self.store.table("matches"))
        ids_to_load = batch.loaded_ids
        changes = {}
        if self.gate:
            incoming = incoming._replace(matches=stage(incoming.matches, "candidates"))
            ids_to_load, changes = self.gate(incoming, self.store)
            incoming = keep_matches(incoming, ids_to_load)
        digests = compute_source_digests(
            records.listings, self.landing, self.xg_key
        ).join(ids_to_load, "match_id", "left_semi")
        if "sources" in self.store:
            # Stage the digests because Replace reads them twice: as rows to insert and as keys to delete.
            digests = stage(digests, "sources")
        metadata_changes = {
            "verdicts": verdicts,
            "sources": Replace(digests, MATCH_KEY),
        }
        changes = changes | metadata_changes | self.store.replacing(incoming)
        if finished:
            changes["quarantine"] = Replace(
                verdicts.where(IS_REJECTED), MATCH_KEY, keys_from="verdicts"
            )
            if _PENDING_EVENTS_TABLE in self.store:
                changes[_PENDING_EVENTS_TABLE] = self.store.read(
                    _PENDING_EVENTS_TABLE
                ).limit(0)
        else:
            pending = verdicts.where(WAS_WRITTEN).where(~commit_filter)
            changes[_PENDING_EVENTS_TABLE] = records.events.join(
                pending, "match_id", "left_semi"
            )
        self.store.commit(changes, note={"batch": self.identity, "finished": finished})


def _filter_landing_by_matches(
    landing: Landing, match_ids: DataFrame, how: str = "left_semi"
) -> Landing:
    """Filter lineup and event files to the given matches, or exclude them with 'left_anti'. Keep all season files."""
    lineups, events = (
        filter_files_by_match(getattr(landing, kind), kind, match_ids, how)
        for kind in ("lineups", "events")
    )
    return Landing(landing.matches, lineups, events)


def _find_first_rejected(verdicts: DataFrame) -> Row | None:
    return verdicts.where(IS_REJECTED).orderBy("first_listing").first()


def is_listed_after(verdict: Row) -> Column:
    """Return a predicate for matches that follow the given one in listing order."""
    listing = verdict.first_listing
    return col("first_listing") > struct(
        lit(listing.file_path).alias("file_path"), lit(listing.pos).alias("pos")
    )


def _fingerprint_deliveries(landing: Landing) -> str:
    """Compute an order-independent fingerprint of the distinct deliveries without reading file contents."""
    hashes = (
        files.selectExpr(
            f"xxhash64('{kind}', delivery_id, file_path, landed_at) AS delivery"
        )
        for kind, files in landing._asdict().items()
    )
    count, digest = (
        union_all(hashes).distinct().selectExpr("count(*)", "bit_xor(delivery)").first()
    )
    return f"{count}:{digest}"
