"""Precomputed serving summaries of the offer table, rebuilt after offers change.

Two views serve the reader application: the distinct filter combinations
(commodity year, state, commodity, plan, type, practice) behind a cascading
filter, and the offer count per county for map shading. Each refresh writes a
new version of the view; readers resolve the newest complete version, so they
are never blocked and never see a half-written view.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans import serving
from furrow.sinks.warehouse import Warehouse

COMBINATIONS_VIEW = "offer_combinations"
COVERAGE_VIEW = "offer_coverage"


def refresh_views(offers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild both views (combinations first, then coverage) and report each duration.

    Returns one row per view: ``view``, ``version_path`` and ``duration_ms``.
    """
    spark = offers.sparkSession
    report = []
    for name, build in ((COMBINATIONS_VIEW, serving.offer_combinations), (COVERAGE_VIEW, serving.offer_coverage)):
        start = time.perf_counter()
        path = warehouse.write(name, build(offers))
        report.append((name, path, int((time.perf_counter() - start) * 1000)))
    return spark.createDataFrame(report, "view string, version_path string, duration_ms bigint") \
                .withColumn("refreshed_at", F.current_timestamp())
