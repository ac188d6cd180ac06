"""Tables kept in one folder for each batch, and the list of batches that readers see.

A table's rows lie in ``<path>/batch=<name>/``, partitioned further below it. A batch counts
from the moment its name is published. Tables can share the list of published batches;
each batch then shows in all of them at once, or in none if the job stopped before.

A new batch can take the place of earlier ones, for all partitions or for some. One small
file under ``<path>/_replaced`` publishes it and tells readers what to skip. Nothing is moved
or deleted: a job that stops before that file has changed nothing, and after it is done.
:meth:`BatchTable.unused` names the folders that nothing reads any more.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Folder:
    """The small files of one folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._file(name))

    def write(self, name: str, text: str, overwrite: bool) -> None:
        """Create a file; without ``overwrite``, an error is raised if it exists."""
        out = self._fs.create(self._file(name), overwrite)
        out.write(bytearray(text.encode()))
        out.close()

    def read(self, name: str) -> str:
        source = self._fs.open(self._file(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()


def one_of(column: str, values) -> str:
    """SQL text: whether an expression has one of some text values."""
    quoted = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in sorted(values))
    return f"{column} IN ({quoted})" if quoted else "false"


class BatchTable:
    """A table of batches at ``path``, each partitioned by ``partitions``.

    ``schema`` has the table's columns; without it, they are those of the stored files.
    ``published`` is the folder that lists published batches, by default one of the table's own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 partitions: list[str] | None = None, published: str | None = None):
        self.spark, self.path, self.schema, self.partitions = spark, path.rstrip("/"), schema, partitions or []
        self._published = Folder(spark, published or f"{self.path}/_published")
        self._replaced = Folder(spark, f"{self.path}/_replaced")
        parts = ", ".join(f"coalesce(cast({p} AS string), '-')" for p in self.partitions)
        self._key = f"concat_ws('/', {parts})" if parts else "''"

    @property
    def key(self) -> Column:
        """A row's partition as text, NULL being a value."""
        return F.expr(self._key)

    def replacements(self) -> list[dict]:
        """What has been replaced so far, oldest first."""
        found = []
        for name in self._replaced.names():
            if name.isdigit():
                try:
                    found.append(json.loads(self._replaced.read(name)))
                except json.JSONDecodeError:  # its writer stopped, so nothing was replaced
                    found.append({"batch": None, "gone": [], "within": [], "keys": []})
        return found

    def published(self, batch: str) -> bool:
        """Whether a batch was ever published, also if it has been replaced since."""
        return self._published.has(batch)

    def _stored(self) -> set[str]:
        names = Folder(self.spark, self.path).names()
        return {name.removeprefix("batch=") for name in names if name.startswith("batch=")}

    def batches(self) -> set[str]:
        """Names of the batches that readers see, at least in part."""
        replaced = self.replacements()
        known = {*self._published.names(), *(r["batch"] for r in replaced)}
        return (self._stored() & known).difference(*(r["gone"] for r in replaced))

    def unused(self) -> list[str]:
        """Folders of replaced batches. No reader needs them, and they may be deleted."""
        gone = {name for r in self.replacements() for name in r["gone"]}
        return [f"{self.path}/batch={name}" for name in sorted(self._stored() & gone)]

    def write(self, rows: DataFrame, batch: str) -> None:
        """Store a batch, which readers don't see yet. The same batch again replaces it."""
        rows.write.mode("overwrite").partitionBy(*self.partitions).parquet(f"{self.path}/batch={batch}")

    def publish(self, batch: str) -> None:
        """Let readers see a stored batch."""
        self._published.write(batch, "", overwrite=True)

    def skipped(self) -> str:
        """An SQL condition on partition columns: rows of seen batches that have been replaced."""
        batches = self.batches()
        parts = [(batches.intersection(r["within"]), r["keys"]) for r in self.replacements()]
        return " OR ".join(f"{one_of('batch', within)} AND {one_of(self._key, keys)}" for within, keys in parts if within) or "false"

    def read(self) -> DataFrame:
        """All rows that count, with their ``batch``. Files of replaced rows are not opened."""
        return self.stored_rows(self.batches()).where(f"NOT ({self.skipped()})")

    def stored_rows(self, batches: set[str]) -> DataFrame:
        """Everything that some batches hold, published or not."""
        batches = sorted(batches)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            every = T.StructType([*self.schema, T.StructField("batch", T.StringType())])
            if not batches:
                return self.spark.createDataFrame([], every)
            reader = reader.schema(every)
        rows = reader.parquet(*(f"{self.path}/batch={name}" for name in batches))
        if self.schema is not None:
            rows = rows.select(*(f"`{name}`" for name in every.names))
        return rows

    def replace(self, batch: str, changes: int, gone: set[str], within: set[str] = frozenset(),
                keys: list[str] = ()) -> None:
        """Publish a stored batch in place of all rows of the batches ``gone``, and of what those
        ``within`` hold in the partitions ``keys``.

        ``changes`` is the number of replacements when the job read the table. If there
        are more by now, another job has replaced rows too, and an error is raised.
        """
        entry = {"batch": batch, "gone": sorted(gone), "within": sorted(within), "keys": sorted(keys)}
        self._replaced.write(f"{changes:08d}", json.dumps(entry), overwrite=False)
