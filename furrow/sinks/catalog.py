"""Catalog ingests: latest filings and curated handbooks, with their document bytes.

Document bytes and catalog rows live in a :class:`~furrow.sinks.warehouse.Warehouse`:
``documents`` (storage_path, content) and ``spoi_documents`` / ``handbooks``
catalogs. Each write is a new table version, so readers never see a partial
catalog. Bytes are written before catalog rows, and a document whose bytes are
missing gets no catalog row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.merge import upsert
from furrow.plans import documents as docs
from furrow.sinks.warehouse import Warehouse
from furrow.sources.listings import relative_path

FILING_CATALOG = "spoi_documents"
HANDBOOK_CATALOG = "handbooks"
DOCUMENT_STORE = "documents"
HANDBOOK_KEY = ("document_short", "document_version")


def read_document_contents(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Bytes of the files under ``root`` as (path relative to root, content).

    Uses the ``binaryFile`` source, so each file is one value (at most 2 GB).
    """
    base = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
                .option("pathGlobFilter", glob).load(root)
    return base.select(relative_path(F.col("path"), root).alias("path"), "content")


def store_documents(items: DataFrame, contents: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    """Store each item's bytes at its ``storage_path``, replacing what was there.

    ``items`` has ``path`` (where the bytes come from) and ``storage_path``;
    ``contents`` has (path, content). Returns one outcome row per item with status
    'stored' or 'failed'; failures do not stop the others. With ``warehouse``
    None nothing is written (a dry run) and outcomes say what would happen.
    """
    j = items.join(contents.select("path", "content"), "path", "left")
    outcome = j.select("*", F.when(F.col("content").isNull(), F.lit("failed")).otherwise(F.lit("stored"))
                       .alias("status"),
                       F.when(F.col("content").isNull(), F.lit("no bytes at source path")).alias("error"))
    if warehouse is not None:
        stored = outcome.filter(F.col("status") == "stored").select("storage_path", "content")
        existing = warehouse.read_or_none(DOCUMENT_STORE)
        merged = stored if existing is None else upsert(existing, stored, ["storage_path"])
        warehouse.write(DOCUMENT_STORE, merged)
    return outcome.drop("content")


def _rank_with_stored(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Per filing key, the winner among stored and incoming rows: newest date, then smallest path.

    Ranking both together means an older incoming filing never overwrites a newer
    stored one; an incoming row wins only by a newer date or, on the same date, a
    smaller path.
    """
    cand = incoming.withColumn("_incoming", F.lit(True))
    if stored is not None:
        cand = cand.unionByName(stored.withColumn("_incoming", F.lit(False)), allowMissingColumns=True)
    w = Window.partitionBy(*docs.FILING_KEY).orderBy(F.col("filing_date").desc(), F.col("path").asc(),
                                                      F.col("_incoming").desc())
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def ingest_filings(files: DataFrame, warehouse: Warehouse | None, now: dt.datetime, *, year: int | None = None,
                   contents: DataFrame | None = None, dry_run: bool = False) -> dict[str, DataFrame]:
    """Build the latest-filing catalog from a document inventory (path, size_bytes, ...).

    Unparseable paths and empty files are dropped, the year filter applies before
    the ranking, and the winner per key is the newest filing (smallest path on a
    tie). Unless ``dry_run``, winners that beat the stored catalog have their
    bytes stored and their catalog rows upserted with ``ingested_at = now``.

    Returns ``{"catalog": rows of this run's survivors, "summary": counts,
    "by_year": survivors per year, "outcomes": store outcomes (absent on a dry run)}``.
    """
    pdfs = docs.inventory_files(files.select("path", "size_bytes")).drop("name") \
               .join(files.select("path", *[c for c in files.columns if c not in ("path", "size_bytes")]), "path")
    parsed = docs.parse_filing_paths(pdfs)
    summary = docs.discovery_summary(parsed, year)
    chosen = docs.filter_catalog(parsed, year).filter(F.col("size_bytes") > 0)
    survivors = docs.latest_filings(chosen)
    rows = docs.filing_catalog_rows(survivors)
    result = {"catalog": rows, "summary": summary, "by_year": docs.filings_by_year(survivors)}
    if dry_run or warehouse is None:
        return result

    stored = warehouse.read_or_none(FILING_CATALOG)
    winners = _rank_with_stored(rows.withColumn("ingested_at", F.lit(now).cast("timestamp")), stored)
    fresh = winners.filter(F.col("_incoming")).drop("_incoming")
    if contents is not None:
        outcomes = store_documents(fresh.select("path", "storage_path"), contents, warehouse)
        ok = outcomes.filter(F.col("status") == "stored").select("storage_path")
        result["outcomes"] = outcomes
        fresh = fresh.join(ok, "storage_path", "left_semi")
    key = list(docs.FILING_KEY)
    merged = fresh if stored is None else upsert(stored, fresh.select(*stored.columns), key)
    warehouse.write(FILING_CATALOG, merged)
    return result


def ingest_handbooks(handbooks: DataFrame, files: DataFrame, warehouse: Warehouse | None, now: dt.datetime, *,
                     document_short: str | None = None, contents: DataFrame | None = None,
                     dry_run: bool = False) -> dict[str, DataFrame]:
    """Validate the handbook manifest and catalog every entry, or write nothing.

    ``handbooks`` are parsed entries (see :func:`furrow.sources.manifests.parse_handbook_entries`).
    A ``document_short`` filter that matches nothing is an error. If any entry
    fails validation, the returned catalog is empty, the errors are reported and
    nothing is written. Otherwise bytes are stored under
    ``lower(short)/version/filename`` and the catalog upserted with ``uploaded_at``.
    """
    if document_short is not None:
        handbooks = handbooks.filter(F.col("document_short") == F.lit(document_short))
        if handbooks.isEmpty():
            raise ValueError(f"no handbook entry has document_short {document_short!r}")
    valid, errors = docs.validate_handbooks(handbooks, files)
    rows = docs.handbook_catalog_rows(valid)
    gate_open = errors.isEmpty()
    result = {"errors": errors}
    if not gate_open:
        result["catalog"] = rows.limit(0)
        return result
    result["catalog"] = rows
    if dry_run or warehouse is None:
        return result
    items = rows.withColumn("path", F.concat(F.lit(docs.HANDBOOK_FOLDER), F.col("filename")))
    fresh = items.withColumn("uploaded_at", F.lit(now).cast("timestamp"))
    if contents is not None:
        outcomes = store_documents(items.select("path", "storage_path"), contents, warehouse)
        result["outcomes"] = outcomes
        fresh = fresh.join(outcomes.filter(F.col("status") == "stored").select("storage_path"), "storage_path",
                           "left_semi")
    stored = warehouse.read_or_none(HANDBOOK_CATALOG)
    fresh = fresh.drop("path", "entry_index", "filename")
    merged = fresh if stored is None else upsert(stored, fresh, list(HANDBOOK_KEY))
    warehouse.write(HANDBOOK_CATALOG, merged)
    return result
