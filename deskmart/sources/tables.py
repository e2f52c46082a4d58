"""Access to the raw source tables in a folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.session import run_together
from deskmart.sources.country_aliases import default_country_aliases
from deskmart.sources.schemas import SCHEMAS
from deskmart.storage.files import Folder
from deskmart.storage.table import StoredTable


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


class Sources:
    """Loads source tables by name with their declared schemas, e.g. `sources["tickets"]`.

    A table is a Parquet file or folder called `<name>.parquet`, or a table of that name in a warehouse's
    raw layer. If the country aliases table is missing, the built-in aliases are used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, str(folder).rstrip("/"))
        self._tables: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return self._is_parquet(name) or self._published(name).exists()

    def verify(self, names: Sequence[str]) -> None:
        """Validate files against the declared schemas, since Spark silently reads a missing column as nulls."""
        if pending := [name for name in names if name not in self._verified]:
            results = run_together(
                self.spark, *(partial(list, self._problems(name)) for name in pending)
            )
            if errors := [error for table_errors in results for error in table_errors]:
                raise SchemaError("; ".join(errors))
            self._verified.update(pending)

    def verify_opened(self) -> None:
        """Validate the schema of every table loaded so far."""
        self.verify(list(self._tables))

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a hash of the tables' file paths, sizes and modification times, without reading file contents."""
        paths = [
            self._path(n) if self._is_parquet(n) else self._published(n).path
            for n in names
            if n in self
        ]
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}.parquet"

    def _is_parquet(self, name: str) -> bool:
        return self.folder.holds(f"{name}.parquet")

    def _published(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder.path}/{name}")

    def _open(self, name: str) -> DataFrame:
        if self._is_parquet(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        if name in self:
            return self._published(name).read()
        if name == "country_aliases":
            return default_country_aliases(self.spark)
        raise FileNotFoundError(f"the source table {self._path(name)} is missing")

    def _problems(self, name: str) -> Iterator[str]:
        try:
            actual_schema = (
                self.spark.read.parquet(self._path(name))
                if self._is_parquet(name)
                else self[name]
            ).schema
        except AnalysisException as error:
            # A feed's folder may not contain any files yet.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        for expected in SCHEMAS[name]:
            if expected.name not in actual_schema.names:
                yield f"{name}.{expected.name} is missing"
            elif (actual := actual_schema[expected.name].dataType) != expected.dataType:
                yield f"{name}.{expected.name} is {actual.simpleString()}, not {expected.dataType.simpleString()}"
