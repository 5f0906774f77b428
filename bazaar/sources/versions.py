"""Tables whose parts are replaced all or nothing, by switching to new folders.

A table is divided by the values of one column: a day, say, or a bucket.  New
rows of a part go to a folder of their own.  A small list then says which
folders make up the table, and readers follow the newest complete list::

    data/<run>/part=2021-12-31/...   rows, written once and never changed
    lists/000000012/...              the folders of every part; complete with its _SUCCESS file

A job that stops at any point before its list is complete leaves the table as
it was.  Folders that are no longer listed stay, so readers that started
earlier can finish.  One job at a time may change a table; two that try get
the same number for their lists, and the second fails.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = "part string, folder string"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that fit a pattern, in any store Spark reads, sorted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


@dataclass(frozen=True)
class SwitchedTable:
    """The table under ``path``, with columns ``schema``, divided by the column ``by`` (never null)."""

    spark: SparkSession
    path: str
    schema: T.StructType
    by: str

    def folders(self) -> dict[str | None, list[str]]:
        """The folders of every part, and under None the table that was there before the first change."""
        complete = matching_paths(self.spark, f"{self.path}/lists/*/_SUCCESS")
        listed = {}
        if complete:
            for row in self.spark.read.schema(_LIST).parquet(complete[-1].removesuffix("/_SUCCESS")).collect():
                listed.setdefault(row["part"], []).append(row["folder"])
        return listed

    def exists(self) -> bool:
        return bool(matching_paths(self.spark, f"{self.path}/lists/*/_SUCCESS"))

    def _switch(self, listed: dict[str | None, list[str]]) -> None:
        numbers = [int(folder.rsplit("/", 1)[1]) for folder in matching_paths(self.spark, f"{self.path}/lists/*")]
        rows = [(part, folder) for part, folders in listed.items() for folder in folders]
        target = f"{self.path}/lists/{max(numbers, default=0) + 1:09d}"
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(target)

    def start_from(self, location: str) -> None:
        """Makes the existing Parquet table at ``location`` the content of this new one, without copying it."""
        self._switch({None: [location]})

    def read(self, parts: list | None = None) -> DataFrame:
        """All rows, or those of some parts; of the others no file is opened, but for the table it started from."""
        listed = self.folders()
        before, kind = listed.pop(None, []), self.schema[self.by].dataType
        values = lambda keys: [F.lit(str(key)).cast(kind) for key in keys]
        wanted = [key for key in listed if parts is None or key in set(map(str, parts))]
        reader = self.spark.read.schema(self.schema)
        tables = []
        if before:
            old = reader.parquet(*before).filter(~F.col(self.by).isin(*values(listed)))
            tables.append(old if parts is None else old.filter(F.col(self.by).isin(*values(parts))))
        if folders := [folder for key in wanted for folder in listed[key]]:
            tables.append(reader.parquet(*folders))
        if not tables:
            return self.spark.createDataFrame([], self.schema)
        return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])

    def _write(self, rows: DataFrame, sort: list[str]) -> dict[str, list[str]]:
        """Writes rows to new folders, one for each part, and returns them."""
        folder, keys = f"{self.path}/data/{uuid.uuid4().hex}", [self.by, *sort]
        # Ranges of the sort columns keep a part with most rows from landing in one task.
        rows = rows.select(self.schema.fieldNames()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        rows.withColumn("part", F.col(self.by).cast("string")).write.partitionBy("part").parquet(folder)
        return {path.rsplit("/part=", 1)[1]: [path] for path in matching_paths(self.spark, f"{folder}/part=*")}

    def replace(self, rows: DataFrame, parts: list, sort: list[str]) -> None:
        """Replaces ``parts`` by ``rows``, which hold only rows of these parts.  A part without rows is empty afterwards.

        ``rows`` may be made from the table itself: its present files stay.
        """
        new = {str(part): [] for part in parts} | self._write(rows, sort)
        if unasked := new.keys() - set(map(str, parts)):
            raise ValueError(f"rows of other parts: {', '.join(sorted(unasked))}")
        listed = self.folders()
        if None in listed and not all(new.values()):
            # An empty part must hide its rows in the table that was there before.
            empty = f"{self.path}/data/{uuid.uuid4().hex}"
            self.spark.createDataFrame([], self.schema).write.parquet(empty)
            new = {part: folders or [empty] for part, folders in new.items()}
        self._switch(listed | new)

    def append(self, rows: DataFrame, sort: list[str]) -> None:
        """Adds ``rows`` to their parts."""
        listed = self.folders()
        new = self._write(rows, sort)
        if None in listed and (first := [part for part in new if part not in listed]):
            # Their earlier rows move to a folder of the part, which hides them in the table from before.
            earlier = self._write(self.read(first), sort)
            listed |= earlier
        self._switch(listed | {part: listed.get(part, []) + folders for part, folders in new.items()})
