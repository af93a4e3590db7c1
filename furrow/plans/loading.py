"""Loading ADM record lines into typed, deduplicated tables, with load accounting.

The unit of input is the ``adm_lines`` table: one row per physical line of a
stand-alone record file (``archive_name`` NULL) or of a ZIP member. Counting
rules, shared by every report here:

* rows_processed - non-blank data lines (line 1 is the header);
* rows_rejected  - data lines with at least one schema violation;
* rows_upserted  - distinct valid keys (keys compare after typing, NULL parts equal).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.layouts import LAYOUTS, Layout, registry_rows
from furrow.operators.dedup import dedup_last_wins
from furrow.operators.ordering import global_rank
from furrow.operators.records import (
    key_text,
    line_verdicts,
    present_record_types,
    typed_records,
    with_record_type,
)
from furrow.session import new_work_dir, shared_dir
from furrow.sinks import keyed
from furrow.sinks.warehouse import Warehouse
from furrow.sources import archives, landing


def loaded_table(lines: DataFrame, lay: Layout, *, with_position: bool = False) -> DataFrame:
    """The table a full load of ``lines`` leaves: valid rows, last one per key wins.

    Order is (file_name, line_number) over stand-alone files and archive members
    alike; ``source_file`` names the archive for member rows.
    """
    winners = dedup_last_wins(typed_records(lines, lay), lay.key, valid="valid")
    cols = list(lay.output_columns)
    if with_position:
        cols += ["file_name", "line_number"]
    return winners.select(*cols)


def _counts(verdicts: DataFrame, group: list[str]) -> DataFrame:
    return verdicts.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_processed"),
        F.count_if(~F.col("valid")).cast("bigint").alias("rows_rejected"),
        F.count_distinct(F.when(F.col("valid"), F.col("key_text"))).cast("bigint").alias("rows_upserted"),
    )


def _file_listing(lines: DataFrame, group: list[str]) -> DataFrame:
    """Distinct files with record type, target table and phase (a small aggregation)."""
    files = lines.groupBy(*group).agg(F.count(F.lit(1)).alias("_lines"))
    reg = lines.sparkSession.createDataFrame(registry_rows(), "record_type string, target_table string, phase int")
    # the registry has 25 rows: a fixed size, safe to broadcast
    return with_record_type(files).join(F.broadcast(reg), "record_type", "left").drop("_lines")


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def file_load_counts(lines: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per stand-alone file: type, target, support and the three counts.

    Unsupported and header-only files are listed with zeros. ``staged`` is the
    same lines staged by record type (see :mod:`furrow.plans.staging`); when given,
    the typing branches read it instead of rescanning ``lines`` per layout.
    """
    standalone = lines.filter(F.col("archive_name").isNull())
    src = standalone if staged is None else staged.filter(F.col("archive_name").isNull())
    counts = _counts(line_verdicts(src), ["file_name"])
    files = _file_listing(standalone, ["file_name"])
    return (files.join(counts, "file_name", "left")
            .select("file_name", "record_type", "target_table",
                    F.col("target_table").isNotNull().alias("supported"),
                    _zero("rows_processed"), _zero("rows_rejected"), _zero("rows_upserted")))


def member_load_counts(lines: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per registered archive member: counts, with header-only members at zero."""
    members = lines.filter(F.col("archive_name").isNotNull())
    src = members if staged is None else staged.filter(F.col("archive_name").isNotNull())
    counts = _counts(line_verdicts(src), ["archive_name", "file_name"])
    files = _file_listing(members, ["archive_name", "file_name"]).filter(F.col("target_table").isNotNull())
    return (files.join(counts, ["archive_name", "file_name"], "left")
            .select("archive_name", "file_name", "record_type", "target_table", "phase",
                    _zero("rows_processed"), _zero("rows_rejected"), _zero("rows_upserted")))


def load_summary(lines: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Counts per archive member and in total per archive (rollup over the member counts)."""
    m = member_load_counts(lines, staged)
    rolled = (m.rollup("archive_name", F.struct("file_name", "record_type").alias("member"))
               .agg(F.sum("rows_processed").alias("rows_processed"),
                    F.sum("rows_upserted").alias("rows_upserted"),
                    F.sum("rows_rejected").alias("rows_rejected"),
                    F.grouping_id().alias("_level")))
    return (rolled.filter(F.col("_level") < 3)
            .select("archive_name",
                    F.when(F.col("_level") == 0, F.col("member.file_name")).alias("member_name"),
                    F.when(F.col("_level") == 0, F.lit("member")).otherwise(F.lit("archive")).alias("level"),
                    F.when(F.col("_level") == 0, F.col("member.record_type")).alias("record_type"),
                    F.col("rows_processed").cast("bigint"), F.col("rows_upserted").cast("bigint"),
                    F.col("rows_rejected").cast("bigint")))


def member_errors(members: DataFrame) -> DataFrame:
    """One error text per member with rejected lines, from :func:`member_load_counts` rows."""
    m = members.filter(F.col("rows_rejected") > 0)
    return m.select(
        "archive_name", F.col("file_name").alias("member_name"), "phase", "record_type",
        F.format_string("%s: %d rejected rows", F.col("file_name"), F.col("rows_rejected")).alias("error"))


def archive_outcomes(requests: DataFrame, manifest: DataFrame, lines: DataFrame,
                     members: DataFrame | None = None) -> DataFrame:
    """The outcome of loading each distinct requested manifest key.

    error   - the key is not in the manifest (matched exactly, no trimming);
    skipped - the entry is already parsed;
    failed  - the entry has no lines at all;
    success - loaded, no member line rejected; partial - loaded with rejects.
    Types are listed per loaded member in load order: phase 1 then 2, code ascending.
    """
    keys = requests.select("manifest_key").distinct()
    entries = manifest.select("manifest_key", "filename", "source", "parsed")
    req = keys.join(entries, "manifest_key", "left")

    if members is None:
        members = member_load_counts(lines)
    per_archive = members.groupBy("archive_name").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("phase", "record_type", "file_name"))),
                lambda s: s["record_type"]),
            ",").alias("record_types"),
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
        F.sum("rows_upserted").cast("bigint").alias("rows_upserted"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
    )
    present = lines.filter(F.col("archive_name").isNotNull()).select("archive_name").distinct() \
                   .withColumn("_has_lines", F.lit(True))

    j = (req.join(present, req["filename"] == present["archive_name"], "left").drop("archive_name")
            .join(per_archive, req["filename"] == per_archive["archive_name"], "left"))
    status = (F.when(F.col("filename").isNull(), F.lit("error"))
               .when(F.col("parsed"), F.lit("skipped"))
               .when(F.col("_has_lines").isNull(), F.lit("failed"))
               .when(F.coalesce(F.col("rows_rejected"), F.lit(0)) > 0, F.lit("partial"))
               .otherwise(F.lit("success")))
    loaded = status.isin("success", "partial")
    return j.select(
        "manifest_key",
        status.alias("status"),
        F.when(loaded, F.coalesce(F.col("record_types"), F.lit(""))).alias("record_types"),
        F.when(loaded, F.coalesce(F.col("rows_processed"), F.lit(0))).cast("bigint").alias("rows_processed"),
        F.when(loaded, F.coalesce(F.col("rows_upserted"), F.lit(0))).cast("bigint").alias("rows_upserted"),
        F.when(loaded, F.coalesce(F.col("rows_rejected"), F.lit(0))).cast("bigint").alias("rows_rejected"),
        F.col("filename"), F.col("source"),
    )


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """One row: total outcomes and the count of each status."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total")]
    for s in ("success", "partial", "skipped", "failed", "error"):
        aggs.append(F.count_if(F.col("status") == s).cast("bigint").alias(s))
    return outcomes.agg(*aggs)


def ingestion_log_rows(outcomes: DataFrame, members: DataFrame) -> DataFrame:
    """One audit row per loaded archive (status success or partial); ``members`` from member_load_counts."""
    loaded = outcomes.filter(F.col("status").isin("success", "partial"))
    errs = (member_errors(members).groupBy("archive_name")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("phase", "record_type",
                                                                                "member_name", "error"))),
                                          lambda s: s["error"]), "; ").alias("error_message")))
    j = loaded.join(errs, loaded["filename"] == errs["archive_name"], "left")
    return j.select(
        F.col("manifest_key"),
        F.lit("adm").alias("source"),
        F.col("filename"),
        F.col("record_types").alias("record_type"),
        "rows_processed", "rows_upserted", "status",
        F.when(F.col("status") == "partial", F.col("error_message")).alias("error_message"),
    )


def append_ingestion_log(log_rows: DataFrame, warehouse: Warehouse, run_id: str,
                         started_at: dt.datetime, completed_at: dt.datetime) -> DataFrame:
    """Append a run's audit rows; a replayed run replaces its own."""
    rows = log_rows.select("*", F.lit(run_id).alias("run_id"),
                           F.lit(started_at).cast("timestamp").alias("started_at"),
                           F.lit(completed_at).cast("timestamp").alias("completed_at"))
    warehouse.append("ingestion_log", rows, run_id)
    return rows


def load_history(log_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Loads newest start first; the start is the first request time of the archive's key."""
    first = requests.groupBy("manifest_key").agg(F.min("requested_at").alias("started_at"))
    j = log_rows.join(first, "manifest_key", "left")
    ranked = global_rank(j, [F.col("started_at").desc_nulls_last(), F.col("filename").asc(),
                             F.col("manifest_key").asc()])
    return ranked.select("rank", "filename", "status", "rows_processed", "rows_upserted", "started_at")


def mark_parsed(manifest: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Set parsed and parsed_at on entries whose archive loaded with status success only."""
    ok = outcomes.filter(F.col("status") == "success").select("manifest_key").distinct() \
                 .withColumn("_ok", F.lit(True))
    j = manifest.join(ok, "manifest_key", "left")
    hit = F.col("_ok").isNotNull()
    cols = []
    for c in manifest.columns:
        if c == "parsed":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col("parsed")).alias("parsed"))
        elif c == "parsed_at":
            cols.append(F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("parsed_at")).alias("parsed_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def classify_files(lines: DataFrame) -> DataFrame:
    """Each distinct (archive_name, file_name) with record type, record name, target and phase."""
    from furrow.functions.text import record_name_of
    j = _file_listing(lines, ["archive_name", "file_name"]) \
        .withColumn("record_name", record_name_of(F.col("file_name")))
    return j.select("archive_name", "file_name", "record_type", "record_name", "target_table",
                    F.col("target_table").isNotNull().alias("supported"), "phase")


def quarantine(typed: DataFrame, lay: Layout, warehouse: Warehouse, run_id: str) -> None:
    """Add the rejected lines of ``typed`` to the quarantine table of their layout, with every reason."""
    rejected = typed.filter(~F.col("valid")).select(
        "file_name", "archive_name", "line_number", F.lit(lay.table).alias("target_table"),
        "reasons", "line", F.lit(run_id).cast("string").alias("run_id"))
    # one folder per table: concurrent writes to one folder would share a commit area
    warehouse.append(f"quarantine/{lay.table}", rejected, run_id)


def load_tables(spark: SparkSession, staged: DataFrame, warehouse: Warehouse, now: dt.datetime, run_id: str, *,
                layouts: tuple[Layout, ...] = LAYOUTS, parallel_tables: int = 8, newest: bool = False) -> list[DataFrame]:
    """Load lines staged by record type into one typed table per type; returns the verdict on each line.

    Each layout is typed once: the typed rows are written to a staging folder split by validity. Rejected rows go
    from there to the quarantine table with their reasons. Of the valid rows, the last one per key in file and line
    order is merged into the stored table (see :mod:`furrow.sinks.keyed`; ``newest`` as there). Lookups load before core tables. A run that was stopped at
    any point can be repeated under its ``run_id``.
    """
    verdicts: dict[str, DataFrame] = {}

    def load_one(lay: Layout) -> None:
        typed_path = f"{warehouse.root}/_typed/{run_id}/{lay.table}"
        typed = typed_records(staged, lay, keep_lines=True).withColumn("line", F.when(~F.col("valid"), F.col("line")))  # only quarantine needs it
        typed.write.mode("overwrite").partitionBy("valid").parquet(typed_path)
        # the written schema (with a boolean partition column), also when a type has no lines
        typed = spark.read.schema(typed.schema).parquet(typed_path)
        verdicts[lay.code] = typed.select("file_name", "archive_name", "line_number", "valid", key_text(
            lay, {k: F.col(k) for k in lay.key}).alias("key_text"))
        quarantine(typed, lay, warehouse, run_id)
        valid = typed.filter(F.col("valid"))
        incoming = (dedup_last_wins(valid, lay.key)
                    .select(*lay.output_columns, *keyed.POSITION, F.lit(now).cast("timestamp").alias("ingested_at")))
        keyed.merge(warehouse, lay.table, incoming, lay.key, newest=newest, parts=1 if lay.phase == 1 else keyed.PARTS,
                    touched=keyed.touched_parts(warehouse, lay.table, valid, lay.key))

    # A record type without lines has nothing to upsert: its table is left as it is.
    present = present_record_types(staged)
    layouts = tuple(lay for lay in layouts if present is None or lay.code in present)
    # Tables of one phase are independent: their jobs run concurrently, so small
    # lookup tables do not leave the cluster idle. Phase 1 (lookups) finishes first.
    for phase in sorted({lay.phase for lay in layouts}):
        batch = sorted((lay for lay in layouts if lay.phase == phase), key=lambda lay: lay.code)
        with ThreadPoolExecutor(max_workers=max(1, min(len(batch), parallel_tables))) as pool:
            for done in [pool.submit(load_one, lay) for lay in batch]:
                done.result()
    return [verdicts[lay.code] for lay in layouts]


def load_record_files(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, now: dt.datetime,
                      run_id: str, *, layouts: tuple[Layout, ...] = LAYOUTS, parallel_tables: int = 8,
                      log_files: bool = False) -> DataFrame:
    """Load lines into one typed table per record type (see :func:`load_tables`); returns the per-file counts.

    The lines are staged once, partitioned by record type, so that each table's plan reads only its own
    partition instead of rescanning every line. With ``log_files``, one audit row per loaded stand-alone file
    is appended to the ingestion log.
    """
    from furrow.plans.staging import stage_record_lines

    verdicts = load_tables(spark, stage_record_lines(lines), warehouse, now, run_id, layouts=layouts, parallel_tables=parallel_tables)
    # the counts come from the typed rows written above, not from typing the lines again
    counts = counts_from_verdicts(lines, verdicts)
    if log_files:
        append_ingestion_log(file_log_rows(counts), warehouse, run_id, now, now)
    return counts


def load_folder(spark: SparkSession, root: str, warehouse: Warehouse, now: dt.datetime, run_id: str) -> DataFrame:
    """Load the text files and ZIP archives below a landing folder into the typed tables, and account for each.

    Returns one row per text file and archive member: archive_name (NULL for a text file), file_name, size_bytes and
    sha256 of its uncompressed bytes, record_type, supported, rows_processed, rows_rejected, rows_upserted and error.
    Files of unregistered types have zeros. A file, archive or member that can't be read has an error, a damaged archive
    without a member's name; the rest still loads. A text file whose name Spark's scan passes over has an error too.
    """
    files = landing.list_folder(spark, root)
    archived = F.col("file_name").rlike(r"(?i)\.zip$")
    hashed = landing.hash_files(files.where(~archived))
    texts = files.where(~archived).join(hashed, "landing_path").select(
        F.lit(None).cast("string").alias("archive_name"), "file_name", F.coalesce("file_size_bytes", "size_bytes").alias("size_bytes"), F.col("checksum").alias("sha256"),
        F.coalesce("error", F.when(F.col("file_name").rlike("^[_.]"), F.lit("not loaded: the name begins with _ or a dot"))).alias("error"))
    members, accounts = archives.read_archive_members(spark, files.where(archived).select("path", F.col("file_name").alias("archive_name")))
    accounts = accounts.withColumnRenamed("member_name", "file_name")
    units = new_work_dir(spark, "landed-units")
    texts.unionByName(accounts).write.parquet(units)

    columns = ["file_name", "archive_name", "line_number", "line", "record_type"]
    lines = landing.read_text_lines(spark, root).select(*columns).unionByName(members.withColumnRenamed("member_name", "file_name").select(*columns))
    verdicts = load_tables(spark, lines, warehouse, now, run_id)
    found = with_record_type(spark.read.parquet(units))
    if verdicts:
        counts = _counts(reduce(DataFrame.unionByName, verdicts), ["archive_name", "file_name"]).withColumnsRenamed({"archive_name": "a", "file_name": "f"})
        found = found.join(counts, F.col("archive_name").eqNullSafe(F.col("a")) & (F.col("file_name") == F.col("f")), "left")
    else:
        found = found.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("rows_processed", "rows_rejected", "rows_upserted")])
    return found.select("archive_name", "file_name", "size_bytes", "sha256", "record_type",
                        F.coalesce(F.col("record_type").isin([lay.code for lay in LAYOUTS]), F.lit(False)).alias("supported"),
                        _zero("rows_processed"), _zero("rows_rejected"), _zero("rows_upserted"), "error")


def file_log_rows(counts: DataFrame) -> DataFrame:
    """Audit rows of a record-file load: one per loaded (supported) file, 'success' or 'partial'."""
    loaded = counts.filter(F.col("supported"))
    status = F.when(F.col("rows_rejected") > 0, F.lit("partial")).otherwise(F.lit("success"))
    return loaded.select(
        F.col("file_name").alias("manifest_key"), F.lit("adm").alias("source"), F.col("file_name").alias("filename"),
        F.col("record_type"), "rows_processed", "rows_upserted", status.alias("status"),
        F.when(F.col("rows_rejected") > 0, F.format_string("%d rejected rows", F.col("rows_rejected")))
         .alias("error_message"))


def unit_counts_from_verdicts(lines: DataFrame, verdicts: list[DataFrame]) -> DataFrame:
    """Per record file or archive member: type, target, phase, support and counts, from typed verdict rows.

    One row per distinct (archive_name, file_name) of ``lines``; units without
    typed lines (unregistered or header-only) have zero counts.
    """
    group = ["archive_name", "file_name"]
    units = _file_listing(lines, group)
    if verdicts:
        units = units.join(_counts(reduce(DataFrame.unionByName, verdicts), group), group, "left")
    else:
        units = units.select("*", *[F.lit(None).cast("bigint").alias(c)
                                    for c in ("rows_processed", "rows_rejected", "rows_upserted")])
    return units.select("archive_name", "file_name", "record_type", "target_table", "phase",
                        F.col("target_table").isNotNull().alias("supported"),
                        _zero("rows_processed"), _zero("rows_rejected"), _zero("rows_upserted"))


def counts_from_verdicts(lines: DataFrame, verdicts: list[DataFrame]) -> DataFrame:
    """Per stand-alone file: type, target, support and counts, from already typed verdict rows.

    ``verdicts`` have file_name, archive_name, line_number, valid and key_text.
    """
    standalone = lines.filter(F.col("archive_name").isNull())
    files = _file_listing(standalone, ["file_name"])
    if verdicts:
        typed_all = reduce(DataFrame.unionByName, verdicts)
        counts = _counts(typed_all.filter(F.col("archive_name").isNull()), ["file_name"])
        files = files.join(counts, "file_name", "left")
    else:
        files = files.select("*", *[F.lit(None).cast("bigint").alias(c)
                                    for c in ("rows_processed", "rows_rejected", "rows_upserted")])
    return files.select("file_name", "record_type", "target_table",
                        F.col("target_table").isNotNull().alias("supported"),
                        _zero("rows_processed"), _zero("rows_rejected"), _zero("rows_upserted"))


def requested_lines(requests: DataFrame, manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of the archives that are requested, known and not parsed yet: all that a load has to read."""
    wanted = manifest.where("NOT parsed").join(requests.select("manifest_key"), "manifest_key", "left_semi")
    return lines.join(wanted.select(F.col("filename").alias("archive_name")).distinct(), "archive_name", "left_semi")


def load_archives(spark: SparkSession, requests: DataFrame, manifest: DataFrame, lines: DataFrame,
                  warehouse: Warehouse, now: dt.datetime, run_id: str) -> DataFrame:
    """Load requested archives: typed tables, one log row per loaded archive, manifest marks.

    Unknown keys are errors, parsed entries are skipped, and an entry without
    lines has failed. The members of the remaining archives are loaded (lookups
    before core tables; one member's rejects do not stop the others), one audit
    row per archive is appended, and only archives without a rejected line are
    marked parsed in a new manifest version. Only lines of these archives are
    staged, and each is typed once. Returns one outcome row per key.
    """
    from furrow.plans.staging import stage_record_lines

    lines = requested_lines(requests, manifest, lines)
    shared_dir(spark)
    verdicts = load_tables(spark, stage_record_lines(lines), warehouse, now, run_id)
    # one row per member and per requested key: materialized once, so that the log
    # and the manifest marks below do not each recount every member
    members = unit_counts_from_verdicts(lines, verdicts).where("supported").checkpoint()
    outcomes = archive_outcomes(requests, manifest, lines, members).checkpoint()
    append_ingestion_log(ingestion_log_rows(outcomes, members), warehouse, run_id, now, now)
    warehouse.write("file_manifest", mark_parsed(manifest, outcomes, now))
    return outcomes


# SQL stating the expected result of classify_files (DuckDB, tables registered as views under their
# names), compared with the Spark query in the tests. The registry comes from the layouts.
CLASSIFY_FILES_SQL = """
WITH registry(record_type, target_table, phase) AS (VALUES {rows}),
files AS (SELECT DISTINCT archive_name, file_name FROM adm_lines),
typed AS (
  SELECT archive_name, file_name, nullif(regexp_extract(file_name, 'A[0-9]{{5}}'), '') AS record_type,
         nullif(regexp_extract(file_name, 'A[0-9]{{5}}_([^_]*)', 1), '') AS record_name
  FROM files)
SELECT t.archive_name, t.file_name, t.record_type, t.record_name, r.target_table,
       r.target_table IS NOT NULL AS supported, r.phase
FROM typed t LEFT JOIN registry r ON t.record_type = r.record_type
""".format(rows=", ".join(f"('{code}', '{table}', {phase})" for code, table, phase in registry_rows()))
