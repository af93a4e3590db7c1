"""Stored directory-listing pages of the publisher, turned into file rows.

A listing page is Apache-style HTML: one line per file with a US-style time,
the size in bytes and a link. Each page is parsed on its own executor row with
built-in regular-expression functions (no Python per row): all matches are
extracted at once, zipped and exploded, and the match index kept as
``position`` so that page order survives the shuffle-free explode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import join_url

# One file line of a listing: time, size (digits only, so '1,234' never matches),
# then the anchor. Case-insensitive, as the publisher mixes 'AM' and 'am'.
LISTING_ENTRY = (r'(?i)(\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}\s+[AP]M)\s+(\d+)\s+'
                 r'<a\s+href="([^"]+)">([^<]+)</a>')

# File names each feed publishes; every feed lists ZIP archives only.
FEED_PATTERN = r"(?i)\.zip\z"

# Listing times are US Central standard time all year round: a fixed -06:00 offset.
LISTING_OFFSET = "-06:00"


def normalize_listing_time(raw: Column, offset: str = LISTING_OFFSET) -> Column:
    """A 12-hour 'M/D/YYYY h:mm AM' text as a UTC timestamp at a fixed offset.

    Runs of white space collapse to one, AM/PM may be in any case, and an
    impossible date or time gives NULL instead of rolling over.
    """
    text = F.upper(F.regexp_replace(F.trim(raw), r"\s+", " "))
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)), F.lit("M/d/yyyy h:mm a XXX"))


def listing_matches(pages: DataFrame) -> DataFrame:
    """Every file-line match of every page, before any filtering.

    Columns: page_id, source, year, base_url, fetched_at, position (0-based match
    index in the page), raw_time, raw_size, href, raw_name.
    """
    groups = [F.regexp_extract_all(F.col("html"), F.lit(LISTING_ENTRY), F.lit(i)) for i in range(1, 5)]
    zipped = F.arrays_zip(*[g.alias(n) for g, n in zip(groups, ("raw_time", "raw_size", "href", "raw_name"))])
    out = pages.select("page_id", "source", "year", "base_url", "fetched_at",
                       F.posexplode(zipped).alias("position", "m"))
    return out.select("page_id", "source", "year", "base_url", "fetched_at", F.col("position").cast("int"),
                      "m.raw_time", "m.raw_size", "m.href", "m.raw_name")


def extract_listings(pages: DataFrame, name_pattern: str = FEED_PATTERN) -> DataFrame:
    """One row per listed data file: name, URL, UTC time and size, with page and position.

    Drops the parent link ('..'), folder links (href ending '/') and names that do
    not match the feed's pattern.
    """
    m = listing_matches(pages)
    name = F.trim(F.col("raw_name"))
    keep = (name != F.lit("..")) & ~F.endswith(F.col("href"), F.lit("/")) & F.regexp_like(name, F.lit(name_pattern))
    return m.filter(keep).select(
        "page_id", "position", "source", "year", name.alias("filename"),
        join_url(F.col("base_url"), name).alias("url"),
        normalize_listing_time(F.col("raw_time")).alias("remote_date"),
        F.col("raw_size").try_cast("bigint").alias("remote_size"),
        "raw_time", "fetched_at", "base_url",
    )


def manifest_key(source: Column, filename: Column) -> Column:
    """The download manifest's key: ``source/filename`` (the year is not part of it)."""
    return F.concat(source, F.lit("/"), filename)


def landing_path(source: Column, year: Column, filename: Column) -> Column:
    """Where a downloaded file lands: ``source/year/filename``, or ``source/filename`` for flat feeds."""
    return F.when(year.isNull(), F.concat(source, F.lit("/"), filename)) \
            .otherwise(F.concat(source, F.lit("/"), year.cast("string"), F.lit("/"), filename))


def derive_file_locations(listed: DataFrame) -> DataFrame:
    """URL, manifest key and landing path of each listed file."""
    return listed.select("page_id", "position", "url",
                         manifest_key(F.col("source"), F.col("filename")).alias("manifest_key"),
                         landing_path(F.col("source"), F.col("year"), F.col("filename")).alias("landing_path"))


def relative_path(path: Column, root: str) -> Column:
    """A file's path below ``root``, both with or without a file system in front. Names are taken as
    they are: the file source reports them as plain text, not as encoded URIs."""
    system = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    folder = re.sub(system, "", root).rstrip("/") + "/"
    plain = F.regexp_replace(path, system, "")
    return F.when(F.startswith(plain, F.lit(folder)), F.substring(plain, len(folder) + 1, 1 << 30)).otherwise(plain)


def read_landed_files(spark, root: str, names: str = r"(?i).*\.zip") -> DataFrame:
    """Landed files under ``root``: landing path relative to root, SHA-256 and real size, whatever their size."""
    from furrow.sources.landing import hash_files, list_folder
    return hash_files(list_folder(spark, root, names)).where("error IS NULL").select("landing_path", "checksum", "file_size_bytes")
