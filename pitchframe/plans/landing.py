"""Pre-ingestion jobs: plan downloads and report the state of landed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, octet_length

from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import is_invalid_path
from pitchframe.operators.catalog import UnknownSeason, resolve_seasons, season_manifest
from pitchframe.operators.documents import read_documents
from pitchframe.schema import Landing
from pitchframe.sources.published import PublishedTables
from pitchframe.sources.raw_folder import scan_raw_files, write_raw_folder
from pitchframe.workspace import checkpoint


def plan_downloads(
    competitions: DataFrame,
    landing: Landing,
    output: PublishedTables,
    names: tuple[str, str] | None = None,
) -> DataFrame:
    """Publish the required files as `manifest` and the missing paths as `to_fetch`, and return the manifest.

    Covers the whole catalog unless `names` gives a (competition, season) pair. Unknown names raise UnknownSeason
    after publishing `available_labels`. Downloading is left to the upstream process that lands the files.
    """
    try:
        seasons = resolve_seasons(competitions, names)
    except UnknownSeason as error:
        output.commit({"available_labels": error.available})
        location = f"the table 'available_labels' in {output.root}"
        raise UnknownSeason(
            error.label, output.read("available_labels").orderBy("label"), location
        ) from None
    manifest = checkpoint(season_manifest(seasons, landing))
    to_fetch = manifest.where("NOT present").select("kind", "file_path").distinct()
    output.commit({"manifest": manifest, "to_fetch": to_fetch})
    return output.read("manifest")


def _union_deliveries(landing: Landing) -> DataFrame:
    labelled = (
        files.withColumns({"kind": lit(kind), "stray": is_invalid_path(kind)})
        for kind, files in landing._asdict().items()
    )
    return union_all(labelled)


def export_raw_folder(landing: Landing, root: str) -> DataFrame:
    """Write the latest files to a raw folder, read it back, and report the state of every delivered path."""
    write_raw_folder(landing, root)
    documents = read_documents(
        _union_deliveries(scan_raw_files(landing.events.sparkSession, root))
    )
    element_counts = documents.groupBy("kind", "file_path").agg(
        expr("IF(bool_and(readable), count(pos), NULL) AS n_elements")
    )
    with_sizes = _union_deliveries(landing).withColumn(
        "n_bytes", octet_length("file_text").cast("bigint")
    )
    deliveries = with_sizes.drop("file_text").distinct()
    path_stats = deliveries.groupBy("kind", "file_path", "stray").agg(
        count("*").alias("deliveries"),
        expr("IF(stray, NULL, max(struct(landed_at, delivery_id, n_bytes))) AS newest"),
    )
    return path_stats.join(element_counts, ["kind", "file_path"], "left").selectExpr(
        "kind",
        "file_path",
        "CASE WHEN stray THEN 'stray' WHEN n_elements IS NULL THEN 'unreadable' ELSE 'readable' END AS state",
        "deliveries",
        "newest.delivery_id",
        "newest.n_bytes",
        "n_elements",
    )
