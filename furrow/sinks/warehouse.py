"""A folder of keyed Parquet tables with atomic version switches.

Each table lives in ``<root>/<table>/v<NNNNNNNN>/``. A write goes to the next
version folder; readers take the highest version that has Spark's ``_SUCCESS``
marker, so they never see a half-written table and are never blocked. A version may hold
some parts of its table only (folders named ``part=...``); the rest is then in
earlier versions. Older versions stay in place until an operator prunes them.
There is one writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._path_cls(path)
        return p.getFileSystem(self._conf), p

    def versions(self, table: str) -> list[int]:
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
                ok_fs, ok = self._fs(f"{self.root}/{table}/{name}/_SUCCESS")
                if ok_fs.exists(ok):
                    out.append(int(name[1:]))
        return sorted(out)

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def path(self, table: str, version: int | None = None) -> str:
        if version is None:
            vs = self.versions(table)
            if not vs:
                raise FileNotFoundError(f"no committed version of {table} under {self.root}")
            version = vs[-1]
        return f"{self.root}/{table}/v{version:08d}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.part_folders(table).values() or [self.path(table)])

    def part_folders(self, table: str) -> dict[str, str]:
        """The newest folder of each part of a table that is stored in parts."""
        found: dict[str, str] = {}
        for version in reversed(self.versions(table)):
            fs, p = self._fs(self.path(table, version))
            names = [st.getPath().getName().removeprefix("part=") for st in fs.listStatus(p) if st.getPath().getName().startswith("part=")]
            for name in names:
                found.setdefault(name, f"{self.path(table, version)}/part={name}")
            if not names or len(found) == int(names[0].split("-")[-1]):
                break
        return found

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def write(self, table: str, df: DataFrame, *, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the next version of ``table`` and return its folder."""
        vs = self.versions(table)
        target = f"{self.root}/{table}/v{(vs[-1] + 1) if vs else 1:08d}"
        writer = df.write.mode("overwrite")  # of what a stopped write may have left there
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def append(self, table: str, df: DataFrame, batch: str | int) -> None:
        """Add the rows of a batch to an append-only table (a log); adding the batch again replaces them."""
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/log/batch=b-{batch}")

    def has_batch(self, table: str, batch: str | int) -> bool:
        """Whether the rows of a batch were added in full."""
        fs, p = self._fs(f"{self.root}/{table}/log/batch=b-{batch}/_SUCCESS")
        return fs.exists(p)

    def mark(self, table: str, step: str) -> None:
        """Note that a step of a longer job on a table is done."""
        fs, p = self._fs(f"{self.root}/{table}/done/{step}")
        fs.create(p, True).close()

    def is_marked(self, table: str, step: str) -> bool:
        fs, p = self._fs(f"{self.root}/{table}/done/{step}")
        return fs.exists(p)

    def read_appended(self, table: str) -> DataFrame | None:
        fs, p = self._fs(f"{self.root}/{table}/log")
        if not fs.exists(p):
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/log").drop("batch")

    def read_batches(self, table: str, prefix: str) -> DataFrame:
        """The rows of those batches of an append-only table whose names begin with ``prefix``."""
        return self.spark.read.parquet(f"{self.root}/{table}/log/batch=b-{prefix}*")
