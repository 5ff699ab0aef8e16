"""Storage layers: Snappy Parquet tables with Hive-style `column=value` partitions and a single writer at a time.

Updates are copy-on-write and touch only the files containing the affected rows. New files are written once to a
staging directory, then renamed into place using a commit manifest, so the next write can complete an interrupted
commit. A directory that is new to the layer is moved with a single rename, however many partitions it contains.
Replaced files are not deleted: they are moved to `_retired`, which can be cleaned up between jobs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tempolake.operators.columns import conform_to_schema
from tempolake.operators.layout import get_input_bytes, task_count
from tempolake.operators.tally import ObservedMetrics
from tempolake.schema import (
    BRONZE_PARTITION,
    GOLD,
    GOLD_PARTITION,
    SILVER_KEY,
    SILVER_PARTITION,
)
from tempolake.sources.files import (
    NO_CHECKSUM_OPTIONS,
    Journal,
    Location,
    ManagedDirectory,
    limit_listing_parallelism,
    limit_scan_partition_size,
    limit_shuffle_partition_size,
)

# Values of a layer's leading partition columns, such as (2025, 1).
Partition = tuple[int | str, ...]

# Column added by `Layer.read_with_files` that holds each row's file path.
FILE_PATH_COLUMN = "stored_file"

_READY_MARKER = "ready.json"
# Characters that Spark percent-encodes in partition directory names, and its placeholder for an empty value.
_PARTITION_ESCAPE_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_GLOB_CHARS = re.compile(r"[*?\[\]{}\\]")


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    new_fields = (
        StructField(field.name, field.dataType)
        for field in other
        if field.name not in schema.names
    )
    return StructType([*schema, *new_fields])


def _escape_partition_value(value: int | str) -> str:
    return (
        _PARTITION_ESCAPE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        or _HIVE_DEFAULT_PARTITION
    )


def _to_sql_literal(value: int | str) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
    )


def _move_contents(source: Location, target: Location, depth: int) -> None:
    """Move files nested `depth` directories deep, recursing only into directories that already exist in `target`."""
    for name in source.names():
        if depth and (target / name).exists():
            _move_contents(source / name, target / name, depth - 1)
        else:
            (source / name).move_to(target / name)


@dataclass(frozen=True)
class Layer:
    """A partitioned table that supports appends and partition-level overwrites and rewrites.

    `sort_by` sets the row order within each file. `layout` distributes rows across write tasks; by default
    rows are rebalanced by the partition columns, which splits a large partition across several tasks.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    fixed_schema: StructType | None = None
    layout: Callable[[DataFrame], DataFrame] | None = None

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.path)

    def as_dealt(self) -> Layer:
        """Return a copy of this layer that writes without a shuffle, for input that is already repartitioned."""
        return replace(self, layout=lambda rows: rows)

    def is_empty(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.folder.names()

    def is_stream_sink(self) -> bool:
        """Return True if a streaming job has committed batches to this layer."""
        return (self.folder / "_batches").exists()

    def has_batch(self, name: str) -> bool:
        """Return True if the streaming batch with this name has been committed."""
        self.recover()
        return (self.folder / f"_batches/{name}.json").exists()

    def existing(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of `partitions` that exist in storage."""
        return {
            tuple(partition)
            for partition in partitions
            if self._partition_folder(partition).exists()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition filter. One predicate per year, rather than per month, keeps the generated code small."""
        values_by_prefix = defaultdict(list)
        for *prefix, last in partitions:
            values_by_prefix[tuple(prefix)].append(_to_sql_literal(last))
        predicates = []
        for prefix, values in values_by_prefix.items():
            equalities = map(
                "{} = {}".format, self.partition_by, map(_to_sql_literal, prefix)
            )
            predicates.append(
                " AND ".join(
                    [
                        *equalities,
                        f"{self.partition_by[len(prefix)]} IN ({', '.join(values)})",
                    ]
                )
            )
        return expr(" OR ".join(predicates) or "false")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole layer or the given partitions. Raises if the layer is missing or unreadable.

        A layer written by another tool has no recorded schema, so its file schemas are merged instead.
        """
        return self._scan(partitions).drop(FILE_PATH_COLUMN)

    def read_as(
        self, schema: StructType, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows conformed to `schema`, or return an empty DataFrame if nothing has been written yet."""
        return (
            self._no_rows(schema)
            if self.is_empty()
            else conform_to_schema(self.read(partitions), schema)
        )

    def read_with_files(
        self, schema: StructType, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read all stored columns plus `FILE_PATH_COLUMN`, filling columns found only in `schema` with nulls."""
        return (
            self._load(schema, [])
            if self.is_empty()
            else self._scan(partitions, schema)
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files of this layer."""
        schema = self._schema() or self.read().schema
        return self._load(schema, [self._stored(file).path for file in files]).drop(
            FILE_PATH_COLUMN
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in `rows` and return the number of rows written."""
        self.recover()
        return self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> int:
        """Append rows as new files and return the number of rows written."""
        self.recover()
        return self._write(rows, "append")

    def swap_files(
        self,
        files: Collection[str],
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        batch: str | None = None,
    ) -> None:
        """Replace `files` with `rows` in an all-or-nothing commit.

        `validate` receives the rows read back from the staged files and can abort the commit by raising.
        Streaming jobs pass a `batch` name so they can check `has_batch` after a restart.
        """
        self._adopt(rows.schema)
        staging_dir = ManagedDirectory.inside(self.folder / "_staged", "change")
        try:
            self._save(self._dealt(rows), (staging_dir / "rows").path, "errorifexists")
            if validate:
                staged_df = replace(self, path=(staging_dir / "rows").path)._load(
                    rows.schema, [(staging_dir / "rows").path]
                )
                validate(staged_df.drop(FILE_PATH_COLUMN))
        except Exception:
            staging_dir.remove()
            raise
        added = (staging_dir / "rows").names()
        retired = [self._relative(file) for file in files]
        staging_dir.write_json(
            _READY_MARKER,
            {
                "schema": rows.schema.jsonValue(),
                "add": added,
                "retire": retired,
                "batch": batch,
            },
        )
        self._publish(staging_dir)
        staging_dir.remove()

    def rewrite(
        self,
        partitions: Collection[Partition] | None,
        schema: StructType,
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Rewrite the given partitions (all if None) with `transform`, whose input has at least `schema`'s columns."""
        self.recover()
        existing_df = self.read_with_files(schema, partitions)
        self.swap_files(
            existing_df.inputFiles(),
            transform(existing_df.drop(FILE_PATH_COLUMN)),
            validate,
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_keys: DataFrame,
        files: Collection[str],
        keyed: Callable[[DataFrame], DataFrame] = lambda df: df,
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> None:
        """Insert `rows` and delete the existing rows in `files` that match `delete_keys`.

        No other files are read or rewritten, and retained rows aren't shuffled if `delete_keys` is broadcast.
        `keyed` fills in any part of the key that existing rows may lack. When there are too many keys to broadcast,
        `split` separates deletion candidates from unaffected rows so that only the candidates are shuffled.
        """
        if not files:
            self.append(rows)
            return
        existing_df = keyed(self.read_files(files))
        if split:
            candidates_df, unaffected_df = split(existing_df)
            unmatched_df = candidates_df.join(delete_keys, delete_keys.columns, "anti")
            retained_df = unmatched_df.hint(
                "rebalance", *self.partition_by
            ).unionByName(unaffected_df)
        else:
            retained_df = existing_df.join(delete_keys, delete_keys.columns, "anti")
        with limit_scan_partition_size(self.spark):
            self.as_dealt().swap_files(
                files,
                retained_df.unionByName(self._dealt(rows), allowMissingColumns=True),
            )

    def files_holding(
        self, keys: DataFrame, partitions: Collection[Partition]
    ) -> list[str]:
        """Return the files in `partitions` that contain a row matching any of `keys`."""
        self.recover()
        matched_df = self.read_with_files(keys.schema, partitions).join(
            keys, keys.columns, "semi"
        )
        return [
            row[FILE_PATH_COLUMN]
            for row in matched_df.select(FILE_PATH_COLUMN).distinct().collect()
        ]

    def recover(self) -> None:
        """Complete any commit that was interrupted after its files were staged."""
        staging_root = self.folder / "_staged"
        for name in staging_root.names():
            if (staging_root / name / _READY_MARKER).exists():
                self._publish(staging_root / name)

    def record_schema(self, schema: StructType) -> None:
        """Record the layer's schema alongside its data so readers don't have to open every file."""
        current_schema = self._schema() or StructType()
        if not set(schema.names) <= set(current_schema.names):
            Journal(self.folder / "_schema").append(
                _merge_schemas(current_schema, schema).jsonValue()
            )

    def _schema(self) -> StructType | None:
        if self.fixed_schema:
            return self.fixed_schema
        schema_json = Journal(self.folder / "_schema").latest()
        return StructType.fromJson(schema_json) if schema_json else None

    def _scan(
        self,
        partitions: Collection[Partition] | None,
        extra_schema: StructType = StructType(),
    ) -> DataFrame:
        if (schema := self._schema()) is None:
            with limit_listing_parallelism(self.spark):
                schema = (
                    self.spark.read.option("mergeSchema", True)
                    .parquet(self.path)
                    .schema
                )
            if not any("=" in name for name in self.folder.names()):
                df = self.spark.read.schema(
                    _merge_schemas(schema, extra_schema)
                ).parquet(self.path)
                df = df.withColumn(FILE_PATH_COLUMN, col("_metadata.file_path"))
                return df if partitions is None else df.filter(self.within(partitions))
        schema = _merge_schemas(schema, extra_schema)
        if partitions is not None:
            return self._load(
                schema,
                [
                    self._partition_folder(partition).path
                    for partition in self.existing(partitions)
                ],
            )
        if len(self.partition_by) <= 2:
            return self._load(schema, [self.path])
        # Spark would list a deeply partitioned layer with one job per month. Passing the month paths needs only one.
        year_dirs = [self.folder / name for name in self.folder.names()]
        return self._load(
            schema,
            [
                (year_dir / name).path
                for year_dir in year_dirs
                for name in year_dir.names()
            ],
            in_tasks=True,
        )

    def _load(
        self, schema: StructType, paths: Collection[str], in_tasks: bool = False
    ) -> DataFrame:
        if not paths:
            return self._no_rows(
                _merge_schemas(schema, StructType().add(FILE_PATH_COLUMN, "string"))
            )
        with limit_listing_parallelism(self.spark, in_tasks):
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*(_GLOB_CHARS.sub(r"\\\g<0>", path) for path in paths))
        return df.selectExpr(
            *map(self._restored, schema), f"_metadata.file_path AS {FILE_PATH_COLUMN}"
        )

    def _restored(self, field: StructField) -> str:
        """Restore empty partition values, which Spark stores as null. Partition columns here are never null."""
        if field.name in self.partition_by and isinstance(field.dataType, StringType):
            return f"coalesce(`{field.name}`, '') AS `{field.name}`"
        return f"`{field.name}`"

    def _no_rows(self, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.range(0).select().limit(0), schema)

    def _partition_folder(self, partition: Partition) -> Location:
        segments = map(
            "{}={}".format, self.partition_by, map(_escape_partition_value, partition)
        )
        return self.folder / "/".join(segments)

    def _relative(self, file_uri: str) -> str:
        """Convert a Spark file URI to a layer-relative path: the partition directories and the file name."""
        return unquote("/".join(file_uri.split("/")[-len(self.partition_by) - 1 :]))

    def _stored(self, file_uri: str) -> Location:
        return self.folder / self._relative(file_uri)

    def _adopt(self, schema: StructType) -> None:
        """Check that existing data is compatible before a write, and record its schema if another tool wrote it."""
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"Spark's file sink keeps a log in {self.path}, which would hide what is added"
            )
        if self.partition_by and any(
            name.endswith(".parquet") for name in self.folder.names()
        ):
            raise ValueError(
                f"{self.path} has files outside partition folders, which readers would then skip"
            )
        current_schema = self._schema() or (
            None if self.is_empty() else self.read().schema
        )
        for field in current_schema or ():
            if (
                field.name in schema.names
                and TimestampNTZType() == schema[field.name].dataType != field.dataType
            ):
                raise TypeError(
                    f"{self.path} doesn't store {field.name} as a wall-clock time"
                )
        if current_schema:
            self.record_schema(current_schema)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return (
            self.layout(rows)
            if self.layout
            else rows.hint("rebalance", *self.partition_by)
        )

    def _save(self, rows: DataFrame, path: str, mode: str) -> None:
        sort_columns = [*self.partition_by, *self.sort_by]
        writer = (
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        ).write
        writer = writer.options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_OPTIONS)
        with limit_shuffle_partition_size(rows.sparkSession):
            writer.parquet(
                path,
                mode=mode,
                partitionBy=list(self.partition_by),
                compression="snappy",
            )

    def _write(self, rows: DataFrame, mode: str) -> int:
        self._adopt(rows.schema)
        observation = ObservedMetrics(rows=count("*"))
        self._save(observation.on(self._dealt(rows)), self.path, mode)
        if row_count := observation.get("rows", 0):
            self.record_schema(rows.schema)
        return row_count

    def _publish(self, staging_dir: Location) -> None:
        """Commit staged files by applying the manifest's renames. Safe to retry until the manifest itself is moved."""
        manifest = (staging_dir / _READY_MARKER).read_json()
        retired_dir = self.folder / "_retired" / staging_dir.path.rpartition("/")[2]
        moves = [
            (self.folder / file, retired_dir / str(index))
            for index, file in enumerate(manifest["retire"])
        ]
        if manifest["batch"]:
            moves.append(
                (
                    staging_dir / _READY_MARKER,
                    self.folder / f"_batches/{manifest['batch']}.json",
                )
            )
        else:
            moves.append(
                (
                    staging_dir / _READY_MARKER,
                    (retired_dir if manifest["retire"] else staging_dir)
                    / "change.json",
                )
            )
        if manifest["add"]:
            self.record_schema(StructType.fromJson(manifest["schema"]))
            _move_contents(staging_dir / "rows", self.folder, len(self.partition_by))
        for parent_dir in {target.path.rpartition("/")[0] for _, target in moves}:
            Location(self.spark, parent_dir).make_folder()
        for source, target in moves:
            if source.exists():
                source.move_to(target)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Write an unpartitioned table, replacing the output of any previous call, and read it back."""
    table = Layer(rows.sparkSession, path, (), fixed_schema=rows.schema).as_dealt()
    table.recover()
    if not (table.is_empty() or (table.folder / "_staged").exists()):
        raise FileExistsError(f"{path} holds files that this library didn't write")
    table.rewrite(None, rows.schema, lambda _: rows)
    return table.read()


def bronze_layer(spark: SparkSession, path: str) -> Layer:
    """Return the bronze layer: raw string values, partitioned by archive year."""
    return Layer(spark, path, BRONZE_PARTITION)


def silver_layer(spark: SparkSession, path: str) -> Layer:
    """Return the silver layer: cleaned hourly readings, partitioned by UTC year and month."""
    return Layer(spark, path, SILVER_PARTITION, sort_by=SILVER_KEY)


def gold_layer(spark: SparkSession, path: str) -> Layer:
    """Return the gold layer: daily aggregates, partitioned by local year, month and town.

    A partition has at most 31 rows, so opening files dominates write time. Writes therefore use every core even for
    small inputs, and the task count grows with the size of the silver input.
    """
    if not Location(spark, path).allows_accents():
        raise RuntimeError(
            "Gold's folders are named after towns: start Spark in a UTF-8 locale, such as LANG=C.UTF-8"
        )

    def repartition_for_write(rows: DataFrame) -> DataFrame:
        return rows.repartition(
            task_count(spark, get_input_bytes(rows)), *GOLD_PARTITION
        )

    return Layer(
        spark,
        path,
        GOLD_PARTITION,
        sort_by=("data_local",),
        fixed_schema=GOLD,
        layout=repartition_for_write,
    )
