"""Change detection: published listings against the download manifest.

The manifest is keyed by ``source/filename``; a listed file matches its entry on
(source, filename). All joins here are equi-joins on those two columns. The
manifest holds one row per downloaded file, so adaptive execution broadcasts it
when its measured size is small and shuffles both sides otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.ordering import global_rank

MATCH = ["source", "filename"]

# Feeds of the publisher and their display labels; other sources show their id.
SOURCE_LABELS = (
    ("adm", "Actuarial Data Master"),
    ("special_provisions", "Special Provisions"),
    ("sob", "Summary of Business"),
    ("cause_of_loss", "Cause of Loss"),
)


def _entries(manifest: DataFrame) -> DataFrame:
    return manifest.select(*MATCH, F.col("remote_date").alias("existing_date"),
                           F.col("remote_size").alias("existing_size"), F.lit(True).alias("_known"))


def _change(remote_date: str = "remote_date", remote_size: str = "remote_size") -> F.Column:
    """'new' without an entry; 'updated' when date or size differ (NULL never equals a value)."""
    same = (F.coalesce(F.col(remote_date) == F.col("existing_date"), F.lit(False))
            & F.coalesce(F.col(remote_size) == F.col("existing_size"), F.lit(False)))
    return (F.when(F.col("_known").isNull(), F.lit("new"))
             .when(~same, F.lit("updated"))
             .otherwise(F.lit("unchanged")))


def diff_listing(listed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every listed file (duplicates across pages kept) classified against the manifest.

    Checksums are ignored, and manifest entries no longer listed are not reported here.
    """
    j = listed.join(_entries(manifest), MATCH, "left")
    return j.select("*", _change().alias("change")).drop("_known")


def changed_files(diff: DataFrame) -> DataFrame:
    """One work list of new and updated files across all listings; duplicates kept."""
    return diff.filter(F.col("change").isin("new", "updated"))


def files_not_landed(changed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Changed files with no manifest entry, matched on source and filename together."""
    return changed.join(manifest.select(*MATCH), MATCH, "left_anti")


def latest_listing_entries(listed: DataFrame) -> DataFrame:
    """Within one (source, year), keep a file name's entry from the latest fetched page.

    Ties go to the larger page id, then the later position. Pages fetched twice
    therefore contribute the newer listing only.
    """
    w = Window.partitionBy("source", "year", "filename").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc())
    return listed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def scan_sources(listed: DataFrame, manifest: DataFrame) -> DataFrame:
    """The scan: the latest listing entry per (source, year, filename), classified."""
    return diff_listing(latest_listing_entries(listed), manifest)


def scan_summary(diff: DataFrame, labels=SOURCE_LABELS) -> DataFrame:
    """Per source: label and counts of new, updated, unchanged and unreadable-time entries.

    Every known feed has a row (zeros when nothing was found); other sources
    present in the diff use their id as label.
    """
    spark = diff.sparkSession
    known = spark.createDataFrame(list(labels), "source string, label string")
    counts = diff.groupBy("source").agg(
        *[F.count_if(F.col("change") == c).cast("bigint").alias(c) for c in ("new", "updated", "unchanged")],
        F.count_if(F.col("remote_date").isNull()).cast("bigint").alias("errors"),
    )
    sources = counts.select("source").unionByName(known.select("source")).distinct()
    # the feed table has four rows: a fixed size, safe to broadcast
    j = sources.join(F.broadcast(known), "source", "left").join(counts, "source", "left")
    return j.select("source", F.coalesce(F.col("label"), F.col("source")).alias("label"),
                    *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                      for c in ("new", "updated", "unchanged", "errors")])


def scan_record(diff: DataFrame, scanned_at: dt.datetime) -> DataFrame:
    """The scan's summary with the time the scan ran, for appending to a scan log."""
    return scan_summary(diff).withColumn("scanned_at", F.lit(scanned_at).cast("timestamp"))


def stale_manifest_entries(manifest: DataFrame, listed: DataFrame) -> DataFrame:
    """Manifest entries whose (source, filename) no listing shows any more."""
    return manifest.join(listed.select(*MATCH), MATCH, "left_anti")


def manifest_summary(manifest: DataFrame) -> DataFrame:
    """Files per source and how many of them are still unparsed."""
    return manifest.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(~F.col("parsed")).cast("bigint").alias("unparsed"),
    )


def list_files(manifest: DataFrame, source: str | None = None) -> DataFrame:
    """Manifest entries (optionally of one source), newest download first, with a 1-based rank."""
    m = manifest if source is None else manifest.filter(F.col("source") == F.lit(source))
    return global_rank(m, [F.col("downloaded_at").desc_nulls_last(), F.col("manifest_key").asc()])


def pending_loads(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each load request marked 'error' (unknown key), 'skipped' (already parsed) or 'pending'.

    Keys match exactly: case and white space matter.
    """
    m = manifest.select("manifest_key", F.col("parsed").alias("_parsed"), F.lit(True).alias("_known"))
    j = requests.join(m, "manifest_key", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("error"))
               .when(F.coalesce(F.col("_parsed"), F.lit(False)), F.lit("skipped"))
               .otherwise(F.lit("pending")))
    return j.select("request_id", "manifest_key", status.alias("status"), "requested_at")


def register_files(landed: DataFrame, listed: DataFrame, manifest: DataFrame, now: dt.datetime) -> DataFrame:
    """The manifest after recording landed files: SHA-256, real size and listing values.

    ``landed`` has ``landing_path`` (``source/[year/]filename``), ``checksum`` and
    ``file_size_bytes``. Each landed file matching a listed file replaces any
    earlier entry of its key with parsed reset to false; other entries stay.
    When a file is listed on several pages, the latest fetch supplies the remote values.
    """
    from furrow.sources.listings import landing_path, manifest_key
    cand = listed.select(
        manifest_key(F.col("source"), F.col("filename")).alias("manifest_key"), "filename", "source", "year",
        landing_path(F.col("source"), F.col("year"), F.col("filename")).alias("landing_path"),
        F.col("url").alias("remote_url"), "remote_date", "remote_size", "fetched_at", "page_id", "position")
    w = Window.partitionBy("landing_path").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc(),
                                                   F.col("position").desc())
    cand = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    fresh = cand.join(landed, "landing_path", "inner").select(
        "manifest_key", "filename", "source", "year",
        F.concat(F.lit("data/"), F.col("landing_path")).alias("local_path"), "remote_url", "remote_date",
        "remote_size", F.lit(now).cast("timestamp").alias("downloaded_at"), "file_size_bytes", "checksum",
        F.lit(False).alias("parsed"), F.lit(None).cast("timestamp").alias("parsed_at"))
    # a key may land under two years; the later landing path wins, as the later download would
    wk = Window.partitionBy("manifest_key").orderBy(F.col("local_path").desc())
    fresh = fresh.withColumn("_r", F.row_number().over(wk)).filter(F.col("_r") == 1).drop("_r")
    from furrow.operators.merge import upsert
    return upsert(manifest, fresh.select(*manifest.columns), ["manifest_key"])


# SQL stating the expected result of these queries (DuckDB, tables registered as views under their names),
# compared with the Spark queries in the tests.
MANIFEST_SUMMARY_SQL = """
SELECT source, count(*) AS files, count(*) FILTER (WHERE NOT parsed) AS unparsed
FROM file_manifest GROUP BY source
"""

PENDING_LOADS_SQL = """
SELECT r.request_id, r.manifest_key,
       CASE WHEN m.manifest_key IS NULL THEN 'error' WHEN m.parsed THEN 'skipped' ELSE 'pending' END AS status
FROM load_requests r LEFT JOIN file_manifest m ON r.manifest_key = m.manifest_key
"""

LIST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY downloaded_at DESC, manifest_key) AS INTEGER) AS rank,
       manifest_key, filename, downloaded_at, parsed
FROM file_manifest WHERE source = 'adm'
"""
