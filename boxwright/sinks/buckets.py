"""Hash-bucketed Parquet tables that support key lookups without a full scan.

Ids and URLs are effectively random, so Parquet's min/max statistics cannot prune on them. Instead,
each row gets a ``key_hash`` column and is written to the partition ``bucket=<n + hash mod n>``,
where n is a power of two chosen from the row count. A lookup reads only the buckets for its keys,
and within those, Parquet's Bloom filters on the hash skip row groups with no matching keys.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.runtime import empty_dataframe, outer_scope_scratch_path
from boxwright.storage import list_names

ROWS_PER_BUCKET = 4096
# Narrow tables need more rows per bucket to avoid small files.
NARROW_ROWS_PER_BUCKET = 1 << 18
WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#key_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#key_hash": "11",
    # Lookups probe many keys at once, and a single false positive forces a row group to be read.
    "parquet.bloom.filter.fpp#key_hash": "0.00001",
    "parquet.enable.dictionary#key_hash": "false",
}
_MAX_PUSHDOWN_KEYS = 10_000


@dataclass(frozen=True)
class BucketedTable:
    """The path of a bucketed table and its non-empty buckets."""

    path: str
    buckets: frozenset[int]

    @classmethod
    def at(cls, path: str) -> "BucketedTable":
        """Discover the buckets of an existing table."""
        entries = [name.partition("=") for name in list_names(path)]
        if any(name.startswith("part-") for name, _, _ in entries):
            raise ValueError(f"{path} was not written in buckets")
        return cls(
            path,
            frozenset(int(value) for name, _, value in entries if name == "bucket"),
        )

    @property
    def n_buckets(self) -> int:
        """The number of buckets the table was partitioned into, including empty ones."""
        return 1 << next(iter(self.buckets), 1).bit_length() - 1

    def folders(self, hashes: Iterable[int] | None = None) -> list[str]:
        """Return the bucket directories that may contain ``hashes``, or all of them by default."""
        n_buckets = self.n_buckets
        candidates = (
            self.buckets
            if hashes is None
            else {n_buckets + key_hash % n_buckets for key_hash in hashes}
        )
        return [
            f"{self.path}/bucket={bucket}"
            for bucket in sorted(candidates & self.buckets)
        ]


@dataclass(frozen=True)
class BucketSpec:
    """A table's lookup key columns and its target maximum number of rows per bucket."""

    key: Sequence[str]
    rows_per_bucket: int = ROWS_PER_BUCKET

    def deal(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Add ``key_hash`` and the ``bucket`` partition column, sized for about ``n_rows`` rows."""
        n_buckets = 1 << (max(n_rows - 1, 0) // self.rows_per_bucket).bit_length()
        bucket = n_buckets + F.pmod(self._hash(), F.lit(n_buckets))
        bucketed = df.withColumns({"key_hash": self._hash(), "bucket": bucket})
        # Unlike repartition, rebalance splits a hot key's bucket across several tasks.
        return (
            bucketed.hint("rebalance", n_buckets, "bucket")
            if n_buckets > 1
            else bucketed
        )

    def copy(self, df: DataFrame) -> BucketedTable:
        """Write a bucketed copy to ``outer_scope_scratch_path``. ``df`` should be cheap to count."""
        path = outer_scope_scratch_path(df.sparkSession)
        writer = self.deal(df, df.count()).write.options(**WRITE_OPTIONS)
        writer.parquet(path, partitionBy="bucket")
        return BucketedTable.at(path)

    def look_up(
        self, tables: Sequence[BucketedTable], schema: str, df: DataFrame
    ) -> DataFrame:
        """Return the rows of ``tables`` whose key appears in ``df``, with the columns in ``schema``.

        For a small key set, the hashes are collected to the driver and pushed down as a filter.
        Otherwise only one value per bucket is collected.
        """
        spark = df.sparkSession
        lookup_keys = df.select(*self.key)
        hashes = lookup_keys.select(self._hash().alias("hash")).distinct()
        hash_values = hashes.limit(_MAX_PUSHDOWN_KEYS + 1).toArrow()["hash"].to_pylist()
        condition = f"key_hash IN ({', '.join(f'{value}L' for value in hash_values)})"
        if len(hash_values) > _MAX_PUSHDOWN_KEYS:
            max_buckets = max((table.n_buckets for table in tables), default=1)
            remainders = hashes.select(F.pmod("hash", F.lit(max_buckets))).distinct()
            hash_values, condition = remainders.toArrow()[0].to_pylist(), "true"
        bucket_paths = [path for table in tables for path in table.folders(hash_values)]
        if not bucket_paths:
            return empty_dataframe(spark, schema)
        candidates = (
            spark.read.schema(f"{schema}, key_hash BIGINT")
            .parquet(*bucket_paths)
            .filter(condition)
        )
        return candidates.drop("key_hash").join(
            lookup_keys, list(self.key), "left_semi"
        )

    def _hash(self) -> Column:
        return F.xxhash64(*self.key)


class RepeatedLookup:
    """Looks up successive batches of keys in a narrow table, e.g. once per streaming micro-batch.

    The first lookup scans the table, which is cheapest for a single batch. The second creates a
    bucketed copy that later lookups reuse.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self._table = table
        self._bucketing = BucketSpec(key, NARROW_ROWS_PER_BUCKET)
        self._is_used, self._copy = False, None

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the table's rows whose key appears in ``df``."""
        key = list(self._bucketing.key)
        if not self._is_used:
            self._is_used = True
            return self._table.join(df.select(key), key, "left_semi")
        self._copy = self._copy or self._bucketing.copy(self._table)
        return self._bucketing.look_up([self._copy], self._table.schema.toDDL(), df)
