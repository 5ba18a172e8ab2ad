"""Persistent Parquet tables that grow by atomic, incremental loads.

A store is a folder of ``load=<n>`` partitions. A load is committed once Spark writes its success
marker, so an interrupted job leaves the store unchanged. Each load writes only the rows it adds,
without rewriting existing data. A store supports one writer at a time.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.counting import materialize_with_count
from boxwright.operators.skew import keep_latest_version, filter_by_keys, last_by
from boxwright.runtime import empty_dataframe, materialize, remove_scratch_tables
from boxwright.schemas import STORED_IMAGES_SCHEMA
from boxwright.sinks.buckets import (
    ROWS_PER_BUCKET,
    NARROW_ROWS_PER_BUCKET,
    WRITE_OPTIONS,
    BucketedTable,
    BucketSpec,
)
from boxwright.sinks.tables import BACKUP_FOLDER, write_table
from boxwright.storage import exists, list_names, locate

_TABLES_PER_TIER = 8
_MAX_PUSHDOWN_KEYS = 256


class AppendOnlyStore:
    """An append-only table, created by its first load.

    ``initial`` provides the store's contents until then. The first load copies those rows into
    the store and leaves their source unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._empty = empty_dataframe(spark, schema)
        self._initial = self._empty if initial is None else self._conform(initial)
        self._loads = []
        self._loads_seen = 0
        self._last_id = 0

    def loads(self) -> Sequence[int]:
        """Return the ids of the committed loads in ascending order.

        Load ids are sequential, so once one is cached only the next id needs to be checked.
        """
        if not self._loads:
            filesystem, root = locate(self.path)
            names = [name for name in list_names(self.path) if name.startswith("load=")]
            markers = filesystem.get_file_info(
                [f"{root}/{name}/_SUCCESS" for name in names]
            )
            committed = [name for name, marker in zip(names, markers) if marker.is_file]
            self._loads = sorted(int(name.removeprefix("load=")) for name in committed)
        while (load_ids := self._loads) and exists(
            f"{self.path}/load={load_ids[-1] + 1}/_SUCCESS"
        ):
            self._loads = [*load_ids, load_ids[-1] + 1]
        return load_ids

    def next_load(self) -> int:
        """Return the id of the next load to write, reusing the id of an uncommitted load."""
        return max(self.loads()[-1:], default=-1) + 1

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows; later loads do not change the result."""
        load_ids = self.loads()
        return self.read_loads(load_ids) if load_ids else self._initial

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Return the rows added by the given loads."""
        return self._scan(load_ids).drop("load") if load_ids else self._empty

    def latest(self, before: int | None = None) -> DataFrame:
        """Return only the latest load, for stores where every load is a full snapshot."""
        return self.read_loads(
            [n for n in self.loads() if before is None or n < before][-1:]
        )

    def unknown(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not stored yet."""
        if not self.loads():
            return df.join(self._initial, list(key_cols), "left_anti")
        return exclude_existing_keys(df, self.read(), key_cols)

    def with_new_ids(self, df: DataFrame) -> DataFrame:
        """Assign each row a unique ``id`` greater than any stored id. Ids are not consecutive."""
        # Ids increase across loads, so only the latest non-empty unseen load needs to be read.
        load_ids = self.loads()
        unseen_dfs = (
            self.read_loads([load_id])
            for load_id in reversed(load_ids[self._loads_seen :])
        )
        for load_df in (
            unseen_dfs if load_ids or self._initial is self._empty else [self._initial]
        ):
            if (max_id := load_df.agg(F.max("id")).first()[0]) is not None:
                self._last_id = max(self._last_id, max_id)
                break
        self._loads_seen = len(load_ids)
        return df.withColumn(
            "id", F.monotonically_increasing_id() + (self._last_id + 1)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as the next load."""
        load_id = self.next_load()
        df = self._conform(df)
        self.put(df if load_id else self._initial.unionByName(df), load_id)

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not stored yet."""
        self.append(self.unknown(df, key_cols))

    def put(self, df: DataFrame, load_id: int) -> DataFrame:
        """Write a load with an explicit id, such as a streaming batch id, and return its rows."""
        return write_table(self._conform(df), f"{self.path}/load={load_id}")

    def compact(self, path: str) -> None:
        """Copy the current rows into a single load of a new store, or retry an interrupted copy."""
        load_id = self.next_load()
        unexpected_entries = set(list_names(path)) - {f"load={load_id}", BACKUP_FOLDER}
        if unexpected_entries or exists(f"{path}/load={load_id}/_SUCCESS"):
            raise FileExistsError(f"{path} is not empty")
        self._copy_to(path, load_id)

    def _copy_to(self, path: str, load_id: int) -> None:
        write_table(self.read(), f"{path}/load={load_id}")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._empty.dtypes
            ]
        )

    def _scan(self, load_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._schema}, load BIGINT").options(
            basePath=self.path
        )
        df = reader.parquet(*[f"{self.path}/load={load_id}" for load_id in load_ids])
        return df.select(*self._empty.columns, "load")


class BucketedStore(AppendOnlyStore):
    """A store whose loads are bucketed by key, so that a batch reads only the buckets it needs.

    Lookups return all non-binary columns, plus each row's load id as ``added_in``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_spec: BucketSpec,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, initial)
        narrow_fields = [
            f"{name} {dtype}" for name, dtype in self._empty.dtypes if dtype != "binary"
        ]
        self._bucketing = bucket_spec
        self._short_schema = ", ".join([*narrow_fields, "added_in BIGINT"])
        self._tables = []
        self._copies = set()
        self._loads_listed = 0

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        if self.loads():
            return self._bucketing.look_up(
                self._lookup_tables(), self._short_schema, df
            )
        key_cols = list(self._bucketing.key)
        narrow_df = empty_dataframe(self.spark, self._short_schema)
        initial = self._initial.selectExpr("*", "0L AS added_in").select(
            narrow_df.columns
        )
        return initial.join(df.select(key_cols), key_cols, "left_semi")

    def unknown(self, df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Return the rows with no stored match on the bucket key plus any extra ``key_cols``."""
        key_cols = list(dict.fromkeys([*self._bucketing.key, *key_cols]))
        existing_keys = self.matching(df).select(key_cols)
        return df.join(
            materialize(existing_keys) if self.loads() else existing_keys,
            key_cols,
            "left_anti",
        )

    def append(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Append rows as the next load. Pass an estimated ``n_rows`` if counting is expensive."""
        self._append(self._conform(df), n_rows, self._initial)

    def put(self, df: DataFrame, load_id: int, n_rows: int | None = None) -> DataFrame:
        """Write a load with an explicit id, such as a streaming batch id, and return its rows."""
        return self._write(self._conform(df), n_rows, self.path, load_id)

    def gather_small_loads(self) -> None:
        """Compact lookup tables to limit the number of files a lookup opens as loads accumulate.

        When a size tier has enough tables, their non-binary columns are merged into one scratch
        table, which this instance uses for later lookups. The store itself is not modified.
        """

        def get_size_tier(table: BucketedTable) -> tuple[bool, int]:
            return table in self._copies, table.n_buckets.bit_length() // 3

        tiers = groupby(sorted(self._lookup_tables(), key=get_size_tier), get_size_tier)
        for tier in [list(tables) for _, tables in tiers]:
            if len(tier) >= _TABLES_PER_TIER:
                folders = [folder for table in tier for folder in table.folders()]
                df = self.spark.read.schema(self._short_schema).parquet(*folders)
                compacted = BucketSpec(
                    self._bucketing.key, NARROW_ROWS_PER_BUCKET
                ).copy(df)
                self._tables = [
                    table for table in self._tables if table not in tier
                ] + [compacted]
                remove_scratch_tables(
                    table.path for table in self._copies.intersection(tier)
                )
                self._copies = self._copies.difference(tier) | {compacted}

    def _copy_to(self, path: str, load_id: int) -> None:
        self._write(self.read(), None, path, load_id)

    def _lookup_tables(self) -> list[BucketedTable]:
        load_ids = self.loads()
        new_tables = [
            BucketedTable.at(f"{self.path}/load={n}")
            for n in load_ids[self._loads_listed :]
        ]
        self._tables += [table for table in new_tables if table.buckets]
        self._loads_listed = len(load_ids)
        return self._tables

    def _append(self, df: DataFrame, n_rows: int | None, initial_df: DataFrame) -> None:
        load_id = self.next_load()
        n_rows = df.count() if n_rows is None else n_rows
        if not load_id and self._initial is not self._empty:
            df = df.unionByName(initial_df)
            n_rows = n_rows + self._initial.count()
        self._write(df, n_rows, self.path, load_id)

    def _write(
        self, df: DataFrame, n_rows: int | None, path: str, load_id: int
    ) -> DataFrame:
        versioned_df = df.withColumn("added_in", F.lit(load_id).cast("long"))
        bucketed_df = self._bucketing.deal(
            versioned_df, df.count() if n_rows is None else n_rows
        )
        written_df = write_table(
            bucketed_df, f"{path}/load={load_id}", ["bucket"], WRITE_OPTIONS
        )
        return written_df.select(self._empty.columns)


class ImageStore(BucketedStore):
    """A store of images keyed by ``image_id``, where later loads supersede earlier versions.

    ``metadata_schema`` declares extra columns, which are null if the input lacks them. Each image's
    ``data_md5`` is stored with it, so changes can be detected without reading the stored bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        metadata_schema: str = "",
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        schema = ", ".join(
            filter(None, [STORED_IMAGES_SCHEMA, metadata_schema, "data_md5 STRING"])
        )
        if initial is not None:
            empty_df = empty_dataframe(spark, schema)
            initial = empty_df.unionByName(
                _with_digest(initial), allowMissingColumns=True
            )
        super().__init__(
            spark, path, schema, BucketSpec(["image_id"], rows_per_bucket), initial
        )

    def read(self) -> DataFrame:
        """Return the latest version of every image."""
        load_ids = self.loads()
        if len(load_ids) < 2:
            return super().read()
        return keep_latest_version(self._scan(load_ids), "image_id", "load").drop(
            "load"
        )

    def describe(self, images: DataFrame) -> DataFrame:
        """Return the latest metadata for the given images, without their bytes."""
        history = self.matching(images)
        if self.loads():
            history = materialize(last_by(history, ["image_id"], ["added_in"]))
        return history.drop("added_in", "n_rows")

    def pictures_of(self, images: DataFrame) -> DataFrame:
        """Return the latest rows for the given images with bytes, reading only their buckets."""
        if not self.loads():
            return filter_by_keys(self._initial, images, "image_id")
        schema = f"{self._schema}, added_in BIGINT"
        history = self._bucketing.look_up(self._lookup_tables(), schema, images)
        return keep_latest_version(history, "image_id", "added_in").drop("added_in")

    def changed(self, images: DataFrame) -> tuple[DataFrame, int]:
        """Return the images that are new or changed since their latest load, and their count."""
        if not self.loads():
            return images, images.count()
        digests = materialize(_with_digest(images).select("image_id", "data_md5"))
        unmatched_digests = digests.join(
            self.describe(digests), digests.columns, "left_anti"
        )
        changes, n_changes = materialize_with_count(unmatched_digests)
        return filter_by_keys(images, changes, "image_id"), n_changes

    def upsert(self, images: DataFrame, n_rows: int | None = None) -> None:
        """Insert or replace images. Ids must be unique and cheap to read on their own."""
        aligned_df = self._empty.unionByName(
            _with_digest(images), allowMissingColumns=True
        )
        retained_df = self._initial.join(
            images.select("image_id"), "image_id", "left_anti"
        )
        self._append(self._conform(aligned_df), n_rows, retained_df)


def _with_digest(images: DataFrame) -> DataFrame:
    return images.withColumn("data_md5", F.md5("image_data"))


def exclude_existing_keys(
    df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored_df``, a narrow table that may be far larger.

    Small key sets are pushed down as an ``IN`` predicate and larger ones as a range, which lets
    Parquet skip older loads when keys increase over time. For other keys, use a ``BucketedStore``.
    """
    incoming_keys = materialize(df.select(*key_cols).distinct())
    pushdown_col = F.col(key_cols[-1])
    values = [
        value
        for (value,) in incoming_keys.select(pushdown_col).take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) <= _MAX_PUSHDOWN_KEYS:
        predicate = pushdown_col.isin(values)
    else:
        predicate = pushdown_col.between(
            *map(
                F.lit,
                incoming_keys.agg(F.min(pushdown_col), F.max(pushdown_col)).first(),
            )
        )
    existing_keys = (
        stored_df.select(*key_cols)
        .filter(predicate)
        .join(incoming_keys, list(key_cols), "left_semi")
    )
    return df.join(materialize(existing_keys), list(key_cols), "left_anti")
