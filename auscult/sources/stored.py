"""Output tables stored as partitioned Parquet, with commit markers that make jobs safe to rerun."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auscult.functions.sql import quote
from auscult.operators.relational import as_schema, create_small_df
from auscult.sources.filesystem import SUPERSEDED_MARKER, VersionedDocument, StoragePath
from auscult.sources.workspace import materialize, scratch_scope
from auscult.tuning import CONCURRENT_WRITERS_CONFIG, overridden, get_shuffle_partitions


@dataclass(frozen=True)
class _Commit:
    """Table metadata, the last batch ID, and the partitions the last write adds and removes."""

    schema: dict
    keys: Sequence[str]
    partition_by: Sequence[str]
    buckets: int
    batch: int = -1
    write: str = ""
    new_parts: Sequence[str] = ()
    old_parts: Sequence[str] = ()


@dataclass(frozen=True)
class BucketedRows:
    """A DataFrame and the table buckets that its keys hash to."""

    rows: DataFrame
    buckets: Sequence[int]


class StoredTable:
    """A plain Parquet table whose ``part=N`` partitions contain only the current rows.

    Each partition holds one write or, in a keyed table, one hash bucket of the first key. Writes
    are staged in a hidden folder, recorded in a commit marker and then moved into place. A failure
    before the commit leaves the table unchanged; after it, the next access completes the move. A
    write may carry an increasing ``batch`` ID, and is skipped if that batch is already committed.

    Only one job may write to a table at a time. It deletes only partitions that it wrote itself;
    replaced partitions from earlier runs are archived under ``_superseded``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._markers = VersionedDocument(
            spark, f"{folder}/_commits", "commit", keep_history=False
        )
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        return self._markers.edition() > 0

    def holds_batch(self, batch: int | None) -> bool:
        return batch is not None and self.exists() and batch <= self._settle().batch

    def read(self, matching: DataFrame | BucketedRows | None = None) -> DataFrame:
        """Read all current rows, or those with a key in ``matching``, pruning other buckets."""
        commit = self._settle()
        if matching is None:
            return self._scan(commit, self._parts())
        if isinstance(matching, DataFrame):
            [buckets] = matching.select(F.collect_set(_bucket_expr(commit))).first()
            matching = BucketedRows(matching, buckets)
        rows = self._scan(commit, self._parts_touched(matching))
        return rows.join(matching.rows, list(commit.keys), "left_semi")

    def prepare(self, rows: DataFrame) -> BucketedRows:
        """Materialize ``rows`` for an upsert, collecting their bucket IDs in the same pass.

        Pass the result to ``read`` or ``add`` to avoid recomputing the bucket IDs.
        """
        commit = self._settle()
        observation = Observation()
        buckets = F.collect_set(_bucket_expr(commit)).alias("buckets")
        df = materialize(
            rows.select(*_quoted_columns(commit)).observe(observation, buckets)
        )
        return BucketedRows(df, observation.get["buckets"])

    def declare(
        self,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> "StoredTable":
        """Create an empty table if it does not exist. ``keys``, if given, form its unique key."""
        if not self.exists():
            self._markers.write(
                asdict(self._form(as_schema(schema), keys, partition_by))
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        *,
        batch: int | None = None,
    ) -> "StoredTable":
        """Overwrite the table with ``rows``."""
        if not self.holds_batch(batch):
            if self.exists():
                self._settle()
            self._write(
                self._form(rows.schema, keys, partition_by), rows, self._parts(), batch
            )
        return self

    @scratch_scope()
    def add(
        self, rows: DataFrame | BucketedRows, *, batch: int | None = None
    ) -> "StoredTable":
        """Append ``rows``, selecting only the columns in the table's schema.

        For a keyed table this is an upsert: ``rows`` must be unique by key, and each replaces
        the existing row with the same key. Only the affected buckets are rewritten.
        """
        if self.holds_batch(batch):
            return self
        commit, affected_parts = self._settle(), []
        if commit.keys:
            prepared = self.prepare(rows) if isinstance(rows, DataFrame) else rows
            updates_df = prepared.rows
            affected_parts = self._parts_touched(prepared)
            existing_df = self._scan(commit, affected_parts)
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in commit.keys
            ]
            rows = existing_df.join(updates_df, join_condition, "left_anti").union(
                updates_df
            )
        self._write(
            commit, rows.select(*_quoted_columns(commit)), affected_parts, batch
        )
        return self

    def _form(
        self, schema: StructType, keys: Sequence[str], partition_by: Sequence[str]
    ) -> _Commit:
        if "part" in schema.names:
            raise ValueError("the column name 'part' is reserved in stored tables")
        if not self.exists() and self._parts():
            raise FileExistsError(
                f"{self.folder} holds partitions that belong to no stored table"
            )
        return _Commit(
            schema.jsonValue(), keys, partition_by, get_shuffle_partitions(self.spark)
        )

    def _write(
        self, spec: _Commit, rows: DataFrame, old_parts: list[str], batch: int | None
    ) -> None:
        version = self._markers.edition() + 1
        write_id = f"{version}-{uuid.uuid4().hex[:8]}"
        df = rows.withColumn(
            "part", _bucket_expr(spec) if spec.keys else F.lit(version)
        )
        writer = (df.hint("rebalance", "part") if spec.keys else df).write
        with overridden(self.spark, CONCURRENT_WRITERS_CONFIG):
            writer.partitionBy("part", *spec.partition_by).parquet(
                f"{self.folder}/_new/{write_id}"
            )
        staging = self._at(f"_new/{write_id}")
        commit = replace(
            spec, write=write_id, new_parts=staging.names("part=*"), old_parts=old_parts
        )
        self._markers.write(
            asdict(commit if batch is None else replace(commit, batch=batch))
        )
        self._move_into_place(commit)
        self._written_here.update(commit.new_parts)
        staging.remove()

    def _settle(self) -> _Commit:
        """Return the latest commit, first completing any interrupted partition moves."""
        commit = _Commit(**self._markers.read())
        if commit.write and self._at(f"_new/{commit.write}").exists():
            self._move_into_place(commit)
        return commit

    def _move_into_place(self, commit: _Commit) -> None:
        """Apply a committed write, which may already be partially applied."""
        pending_parts = set(self._at(f"_new/{commit.write}").names("part=*"))
        moved_parts = set(commit.new_parts) - pending_parts
        for part in set(commit.old_parts) - moved_parts:
            if part in self._written_here:
                self._at(part).remove()
            elif self._at(part).exists():
                self._at(part).move_to(
                    f"{self.folder}/{SUPERSEDED_MARKER}/{commit.write}/{part}"
                )
        for part in pending_parts:
            self._at(f"_new/{commit.write}/{part}").move_to(f"{self.folder}/{part}")

    def _scan(self, commit: _Commit, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not parts:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        rows = reader.parquet(*(f"{self.folder}/{part}" for part in parts))
        return rows.select(*_quoted_columns(commit))

    def _parts(self) -> list[str]:
        return StoragePath(self.spark, self.folder).names("part=*")

    def _parts_touched(self, rows: BucketedRows) -> list[str]:
        return sorted(
            {f"part={bucket}" for bucket in rows.buckets}.intersection(self._parts())
        )

    def _at(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{relative_path}")


def replace_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``rows`` and return a DataFrame that reads them back."""
    return (
        StoredTable(rows.sparkSession, folder)
        .replace(rows, partition_by=partition_by)
        .read()
    )


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored table without its ``part`` column, falling back to a plain Parquet read."""
    table = StoredTable(spark, folder)
    return table.read() if table.exists() else spark.read.parquet(folder)


def _quoted_columns(commit: _Commit) -> list[str]:
    return [quote(field["name"]) for field in commit.schema["fields"]]


def _bucket_expr(commit: _Commit) -> Column:
    key = StructType.fromJson(commit.schema)[commit.keys[0]]
    return F.pmod(F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(commit.buckets))
