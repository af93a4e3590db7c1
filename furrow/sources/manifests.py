"""JSON manifests: the downloader's file manifest and the curated handbook list.

The download manifest is one JSON document per folder::

    {"version": 1, "lastFullScan": "...", "files": {"<source>/<filename>": {...entry...}}}

with camelCase entry fields and ISO-8601 times. It is read with an explicit
schema (never inferred) and the ``files`` map exploded into one row per entry.

Handbook entries are single JSON objects whose required fields must be JSON
strings; they are parsed as VARIANT so that a version written as a number is
still recognised as a number and not silently turned into text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (column, JSON field, Spark type) of a manifest entry; times travel as ISO text.
MANIFEST_ENTRY_FIELDS = (
    ("filename", "filename", "string"),
    ("source", "source", "string"),
    ("year", "year", "int"),
    ("local_path", "localPath", "string"),
    ("remote_url", "remoteUrl", "string"),
    ("remote_date", "remoteDate", "timestamp"),
    ("remote_size", "remoteSize", "bigint"),
    ("downloaded_at", "downloadedAt", "timestamp"),
    ("file_size_bytes", "fileSizeBytes", "bigint"),
    ("checksum", "checksum", "string"),
    ("parsed", "parsed", "boolean"),
    ("parsed_at", "parsedAt", "timestamp"),
)

_JSON_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
               "boolean": T.BooleanType(), "timestamp": T.StringType()}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("lastFullScan", T.StringType()),
    T.StructField("files", T.MapType(T.StringType(), T.StructType(
        [T.StructField(js, _JSON_TYPES[t]) for _, js, t in MANIFEST_ENTRY_FIELDS]))),
])

MANIFEST_COLUMNS = ("manifest_key",) + tuple(c for c, _, _ in MANIFEST_ENTRY_FIELDS)


def _iso_time(col: Column) -> Column:
    return col.try_cast("timestamp")


def manifest_entries(docs: DataFrame) -> DataFrame:
    """One row per entry of parsed manifest documents (``version``, ``lastFullScan``, ``files``)."""
    out = docs.select(_iso_time(F.col("lastFullScan")).alias("last_full_scan"),
                      F.explode("files").alias("manifest_key", "e"))
    cols = [F.col("manifest_key")]
    for col, js, t in MANIFEST_ENTRY_FIELDS:
        v = F.col(f"e.{js}")
        cols.append((_iso_time(v) if t == "timestamp" else v).alias(col))
    return out.select(*cols, "last_full_scan")


def read_file_manifests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read manifest JSON files (one document each) into one row per entry.

    An absent manifest is an empty table, as for a first run.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            present.append(p)
    if not present:
        return manifest_entries(spark.createDataFrame([], MANIFEST_SCHEMA))
    docs = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").option("mode", "FAILFAST").json(present)
    return manifest_entries(docs)


def manifest_document(entries: DataFrame, last_full_scan: Column | None = None, version: int = 1) -> DataFrame:
    """The inverse of :func:`manifest_entries`: one JSON text row holding every entry.

    ``last_full_scan`` is an aggregate expression over the entries (ISO text).

    A manifest is a single document by design (the downloader rewrites it whole),
    so its entries meet in one row here.
    """
    def js_value(col: str, t: str) -> Column:
        if t == "timestamp":
            return F.date_format(F.col(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return F.col(col)
    entry = F.struct(*[js_value(c, t).alias(js) for c, js, t in MANIFEST_ENTRY_FIELDS])
    scan = last_full_scan if last_full_scan is not None else F.lit(None).cast("string")
    doc = entries.agg(F.map_from_entries(F.collect_list(F.struct("manifest_key", entry))).alias("files"),
                      scan.alias("lastFullScan"))
    return doc.select(F.to_json(F.struct(F.lit(version).alias("version"), "lastFullScan", "files"),
                                {"ignoreNullFields": "false"}).alias("value"))


# Fields of a curated handbook entry; the first four are required JSON strings.
HANDBOOK_REQUIRED = ("filename", "document_short", "document_full", "document_version")
HANDBOOK_OPTIONAL = ("fcic_number", "reinsurance_year", "rma_source_url", "notes")


def _is_number(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _json_text(v: Column, name: str) -> Column:
    """The field as text: strings unquoted, numbers in their JSON text; JSON null or absent is NULL.

    A parsed number no longer tells 1.10 from 1.1, so its text is taken from the entry. Within a string the quotes
    around a name would be escaped, so the name with its quotes is found as a field only.
    """
    written = F.regexp_extract("entry_json", rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(_is_number(v, name), written).otherwise(F.variant_get(v, f"$.{name}", "string"))


def _is_string(v: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")) == F.lit("STRING"), F.lit(False))


def parse_handbook_entries(entries: DataFrame) -> DataFrame:
    """Typed handbook rows from ``entry_index`` and ``entry_json``.

    Every field is its JSON value as text; ``<field>_is_string`` records whether a
    required field was a JSON string. ``reinsurance_year`` is kept only when it is
    a whole JSON number in smallint range.
    """
    v = F.parse_json(F.col("entry_json"))
    base = entries.select("entry_index", "entry_json", v.alias("_v"))
    ry_num = F.try_variant_get(F.col("_v"), "$.reinsurance_year", "decimal(38,10)")
    whole_year = _is_number(F.col("_v"), "reinsurance_year") & (ry_num == F.floor(ry_num)) & ry_num.between(-32768, 32767)
    cols = [F.col("entry_index")]
    for name in HANDBOOK_REQUIRED + HANDBOOK_OPTIONAL:
        if name == "reinsurance_year":
            cols.append(F.when(whole_year, ry_num.cast("smallint")).alias(name))
        else:
            cols.append(_json_text(F.col("_v"), name).alias(name))
    cols += [_is_string(F.col("_v"), n).alias(f"{n}_is_string") for n in HANDBOOK_REQUIRED]
    return base.select(*cols)


def read_handbook_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a handbook manifest file ``{"handbooks": [...]}`` as (entry_index, entry_json).

    A missing file, malformed JSON or a missing ``handbooks`` array is an error:
    an ingest must not proceed on a partial manifest. Each element keeps its
    zero-based position and its JSON text, ready for :func:`parse_handbook_entries`.
    """
    doc = (spark.read.option("multiLine", "true").option("mode", "FAILFAST")
           .schema("handbooks array<string>").json(path))
    if doc.filter(F.col("handbooks").isNull()).limit(1).count() > 0:
        raise ValueError(f"{path}: no 'handbooks' array")
    return doc.select(F.posexplode("handbooks").alias("entry_index", "entry_json")) \
              .select(F.col("entry_index").cast("bigint"), "entry_json")
