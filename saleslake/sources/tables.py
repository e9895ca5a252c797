"""The table store: named Parquet tables with a quality tag.

A store is one database: a folder under a root (by default the session's
warehouse) with one sub-folder per table, declared in the session catalog as
external Parquet tables whose ``quality`` property records the layer
(``bronze``, ``bronze_quarantine``, ``silver``, ``silver_quarantine``,
``gold`` or ``audit``).  Writes replace a table whole, replace some of its
parts, or append; an empty DataFrame still produces a readable, empty table with
its schema.

A table may be kept in parts: folders for the values of an expression, such as
the month of a sale.  The expression is no column of the table.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.session import warehouse_dir

DEFAULT_DATABASE = "saleslake"

PART = "_part"

# The rows of a table in parts are found in its sub-folders.
IN_SUBFOLDERS = "recursiveFileLookup"

# Ids are most of what is stored, and Spark's default codec hardly makes them smaller.
COMPRESSION = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE, root: str | None = None):
        self.spark = spark
        self.database = database
        self.tags: dict[str, str] = {}  # table properties that all writes set, such as the id of a run
        self.root = os.path.join((root or warehouse_dir(spark)).rstrip("/"), f"{database}.db")
        location = self.root.replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def ident(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return bool(p.getFileSystem(hconf).exists(p))

    def write(
        self,
        df: DataFrame,
        name: str,
        quality: str,
        mode: str = "overwrite",
        part: Column | None = None,
        metrics: dict[str, Column] | None = None,
    ) -> dict[str, int]:
        """Store ``df`` as table ``name`` tagged with ``quality``.

        With ``part`` (a string expression) the table is kept in parts, whose
        files are balanced by size.  Mode ``parts`` replaces only the parts that
        ``df`` has rows for; each is derived from other tables, so a write that
        failed half-way is mended by repeating it.

        Returns the rows written and any extra ``metrics`` (aggregate columns),
        all measured while the rows are written, without a second pass.
        """
        obs = Observation(f"write_{self.database}_{name}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in (metrics or {}).items()]
        writer = df.observe(obs, *exprs)
        if part is not None:
            writer = writer.withColumn(PART, part).hint("rebalance", PART)
        writer = writer.write.mode("overwrite" if mode == "parts" else mode).format("parquet").option("compression", COMPRESSION)
        if part is not None:
            writer = writer.partitionBy(PART).option("partitionOverwriteMode", "dynamic" if mode == "parts" else "static")
        writer.save(self.path(name))
        self.register(name, quality)
        try:
            measured = obs.get
        except Py4JJavaError:  # rows are not measured where Spark knows beforehand that there are none
            measured = {}
        return {k: int(measured.get(k) or 0) for k in ("rows", *(metrics or {}))}

    def append(self, df: DataFrame, name: str, part: Column) -> None:
        """Add rows to a registered table in parts; for small, frequent writes."""
        df.withColumn(PART, part).hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(self.path(name), compression=COMPRESSION)

    def clear_part(self, name: str, value: str) -> None:
        """Leave no row in one part of a table."""
        if self.exists(f"{name}/{PART}={value}"):
            self.read(name).limit(0).write.mode("overwrite").parquet(self.path(f"{name}/{PART}={value}"))

    def register(self, name: str, quality: str, schema: StructType | None = None) -> None:
        """(Re)declare the catalog entry of a stored table with its tag.

        The entry is external, so dropping it never deletes data.  Give the
        schema when the folder may still be empty (a stream that has not
        written yet).
        """
        location = self.path(name).replace("'", "\\'")
        columns = f"({schema.toDDL()}) " if schema is not None else ""
        tags = ", ".join(f"'{k}' = '{v}'" for k, v in {"quality": quality, **self.tags}.items())
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(name)}")
        self.spark.sql(
            f"CREATE TABLE {self.ident(name)} {columns}USING parquet OPTIONS ({IN_SUBFOLDERS} = 'true') LOCATION '{location}' "
            f"TBLPROPERTIES ({tags})")

    def read(self, name: str, parts: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
        """A stored table, or only the given parts of it.  A known schema saves looking into the files."""
        reader = self.spark.read.option(IN_SUBFOLDERS, "true")
        if parts is None:
            return (reader.schema(schema) if schema else reader).parquet(self.path(name))
        schema = schema or self.read(name).schema
        paths = [self.path(f"{name}/{PART}={v}") for v in parts if self.exists(f"{name}/{PART}={v}")]
        return reader.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def quality(self, name: str) -> str | None:
        return self.tag(name, "quality")

    def tag(self, name: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(name)}").where(F.col("key") == key).collect()
        return rows[0]["value"] if rows else None
