"""Parquet tables that apply each load exactly once and remain readable during writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions import names
from larder.sources import filesystem
from larder.sources.buckets import BucketSpec, estimate_bucket_count
from larder.sources.tables import MAX_PUSHDOWN_KEYS, filter_by_keys, create_small_df

Transform = Callable[[DataFrame], DataFrame]
Companion = DataFrame | Callable[[DataFrame, DataFrame], DataFrame]

# A part is compacted only once the newer parts together reach this fraction of its size.
COMPACTION_RATIO = 0.25

COMMITS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Commit:
    """A committed load and the ``parts`` in its table snapshot: older versions, then its own.

    ``buckets`` is the bucket count shared by all parts, or 0 if they are unbucketed.
    """

    parts: tuple[int, ...]
    load_id: str
    buckets: int = 0

    @property
    def version(self) -> int:
        return self.parts[-1]

    @property
    def marker(self) -> str:
        older_parts = "-".join(map(str, self.parts[:-1]))
        return f"{self.version:010d}x{self.buckets}.{older_parts}.{quote(self.load_id, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> Commit:
        prefix, older_parts, load_id = marker.split(".", 2)
        version, _, buckets = prefix.partition("x")
        parts = (*map(int, filter(None, older_parts.split("-"))), int(version))
        return cls(parts, unquote(load_id), int(buckets or 0))


class LoadedTable:
    """A table stored as a large base part and a few progressively smaller incremental parts.

    Each load is written to its own directory and becomes visible only once its marker exists in
    ``commits/``, so an interrupted write leaves the table unchanged. The latest marker lists all
    active parts, and ``loads/`` records applied loads so that replays are skipped. Neither lookup
    slows down as the history grows. Concurrent writers are not supported.

    ``merge`` reduces the rows for each ``key`` and must be associative and commutative; without it
    the table is append-only. A load writes only its own rows until ``max_increments`` incremental
    parts have accumulated, at which point the next load compacts the newest, small parts.

    All parts of a keyed table use the same bucketing, so they merge without a shuffle. Unless set
    explicitly, ``buckets`` is estimated from the table size on each full rewrite. A load that alone
    needs more than twice the current bucket count triggers a full compaction and rebucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        key: str | None = None,
        max_increments: int = 8,
        buckets: int | None = None,
    ):
        if (merge is None) != (key is None):
            raise ValueError("merge and key go together")
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.merge = merge
        self.key = key
        self.max_increments = max_increments
        self.buckets = buckets

    def load_count(self) -> int:
        last_commit = self._last_commit()
        return last_commit.version + 1 if last_commit else 0

    def has(self, load_id: str) -> bool:
        """Return whether the load has already been applied."""
        return self._is_applied(load_id, self._last_commit())

    def read(self) -> DataFrame:
        """Read the current snapshot, scanning each part once without a shuffle."""
        return self._current(self._last_commit())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys``. Small key sets skip most of the table."""
        return self._matching(self._last_commit(), keys)

    def read_companion(self, name: str, schema: str) -> DataFrame:
        """Read the named companion table committed with the latest load."""
        if not (parts := self._parts()):
            return create_small_df(self.spark, [], schema)
        companion_dir = filesystem.join(self._folder(parts[-1]), name)
        return self.spark.read.schema(schema).parquet(companion_dir)

    def apply(self, load_id: str, rows: DataFrame, **companions: Companion) -> bool:
        """Apply a load idempotently and return whether anything was written.

        ``companions`` are additional tables committed atomically with the load. Each is a DataFrame
        or a function that takes the previous rows for the written keys and the newly written rows.
        """
        last_commit = self._last_commit()
        if self._is_applied(load_id, last_commit):
            return False
        parts = last_commit.parts if last_commit else ()
        rows = self._conform(rows)
        needs_rebucketing = (
            last_commit and 0 < 2 * last_commit.buckets < self._buckets_for(rows)
        )
        retained_parts = () if needs_rebucketing else self._parts_to_keep(parts)
        if parts_to_compact := parts[len(retained_parts) :]:
            rows = rows.unionByName(self._scan(parts_to_compact))
        self._commit(last_commit, retained_parts, load_id, rows, companions)
        return True

    def replace(self, load_id: str, rows: DataFrame, **companions: Companion) -> bool:
        """Overwrite the table with ``rows``, unless the load has already been applied."""
        last_commit = self._last_commit()
        if self._is_applied(load_id, last_commit):
            return False
        self._commit(last_commit, (), load_id, self._conform(rows), companions)
        return True

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need, for a retention policy to expire."""
        parts = self._parts()
        return [self._folder(v) for v in range(max(parts, default=0)) if v not in parts]

    def _parts_to_keep(self, parts: tuple[int, ...]) -> tuple[int, ...]:
        """Return the parts that the next load will not compact."""
        if len(parts) <= self.max_increments:
            return parts
        sizes = [
            filesystem.size_in_bytes(self.spark, self._folder(part)) for part in parts
        ]
        cutoff = len(parts) - 1
        while cutoff and sum(sizes[cutoff:]) >= COMPACTION_RATIO * sizes[cutoff - 1]:
            cutoff -= 1
        return parts[:cutoff]

    def _buckets_for(self, rows: DataFrame) -> int:
        return (self.buckets or estimate_bucket_count(rows)) if self.key else 0

    def _parts(self) -> tuple[int, ...]:
        last_commit = self._last_commit()
        return last_commit.parts if last_commit else ()

    def _last_commit(self) -> Commit | None:
        commits_dir = filesystem.join(self.path, "commits")
        for subdir in reversed(filesystem.list_names(self.spark, commits_dir)):
            if markers := filesystem.list_names(
                self.spark, filesystem.join(commits_dir, subdir)
            ):
                return Commit.from_marker(markers[-1])
        return None

    def _is_applied(self, load_id: str, last_commit: Commit | None) -> bool:
        if last_commit is None:
            return False
        return last_commit.load_id == load_id or filesystem.exists(
            self.spark, self._receipt(load_id)
        )

    def _receipt(self, load_id: str) -> str:
        return filesystem.join(self.path, "loads", f"load-{quote(load_id, safe='')}")

    def _folder(self, version: int) -> str:
        return filesystem.join(self.path, "data", f"{version:010d}")

    def _scan(self, parts: Sequence[int], buckets: int = 0) -> DataFrame:
        part_dirs = [filesystem.join(self._folder(part), "rows") for part in parts]
        if not buckets:
            return self.spark.read.schema(self.schema).parquet(*part_dirs)
        versions = ",".join(f"{part:010d}" for part in parts)
        pattern = filesystem.join(self.path, "data", f"{{{versions}}}", "rows")
        # A glob would silently skip missing parts.
        if filesystem.count_matches(self.spark, pattern) < len(parts):
            raise FileNotFoundError(
                f"Some of these parts are missing: {', '.join(part_dirs)}"
            )
        return BucketSpec(self.key, buckets).read(self.spark, pattern, self.schema)

    def _current(
        self, commit: Commit | None, filter_fn: Transform = lambda rows: rows
    ) -> DataFrame:
        if commit is None:
            return create_small_df(self.spark, [], self.schema)
        rows = filter_fn(self._scan(commit.parts, commit.buckets))
        return self.merge(rows) if self.merge and len(commit.parts) > 1 else rows

    def _matching(
        self, commit: Commit | None, keys: DataFrame, count: int = 0
    ) -> DataFrame:
        """Look up keys. If too many to push down, bucket them to avoid shuffling the table."""
        keys = keys.select(names.column(self.key))
        if commit and commit.buckets:
            bucket_spec = BucketSpec(self.key, commit.buckets)
            if count > MAX_PUSHDOWN_KEYS:
                return self._current(
                    commit, lambda rows: bucket_spec.matching(rows, keys, count)
                )
            keys = bucket_spec.align(keys)
        return self._current(commit, lambda rows: filter_by_keys(rows, keys, self.key))

    def _conform(self, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        types = {
            names.quote(field.name): field.dataType.simpleString() for field in fields
        }
        return rows.selectExpr(
            *(f"cast({name} AS {dtype}) AS {name}" for name, dtype in types.items())
        )

    def _commit(
        self,
        last_commit: Commit | None,
        retained_parts: tuple[int, ...],
        load_id: str,
        rows: DataFrame,
        companions: dict[str, Companion],
    ) -> None:
        """Write a load and commit its marker, recording the prior load ID first so none is lost."""
        version = last_commit.version + 1 if last_commit else 0
        buckets = last_commit.buckets if retained_parts else self._buckets_for(rows)
        commit = Commit((*retained_parts, version), load_id, buckets)
        part_dir = self._folder(version)
        metrics = Observation()
        rows = (self.merge(rows) if self.merge else rows).observe(
            metrics, F.count("*").alias("n")
        )
        if commit.buckets:
            # The base part is the largest, so it gets Bloom filters to let lookups skip most of it.
            bucket_spec = BucketSpec(self.key, commit.buckets)
            bucket_spec.write(
                rows, filesystem.join(part_dir, "rows"), bloom_filter=not retained_parts
            )
        else:
            rows.write.parquet(filesystem.join(part_dir, "rows"), mode="overwrite")
        for name, companion in companions.items():
            if callable(companion):
                part_df = self._scan([version], commit.buckets)
                row_count = metrics.get.get("n", 0)
                companion = companion(
                    self._matching(last_commit, part_df, row_count), part_df
                )
            companion.write.parquet(filesystem.join(part_dir, name), mode="overwrite")
        if last_commit and not filesystem.exists(
            self.spark, self._receipt(last_commit.load_id)
        ):
            filesystem.create_marker(self.spark, self._receipt(last_commit.load_id))
        commit_subdir = f"{commit.version // COMMITS_PER_FOLDER:07d}"
        filesystem.create_marker(
            self.spark,
            filesystem.join(self.path, "commits", commit_subdir, commit.marker),
        )


def split_into_monthly_loads(
    rows: DataFrame, time_col: str = "received_at"
) -> Iterator[tuple[str, DataFrame]]:
    """Split a stored feed into one load per calendar month, oldest first, with IDs like 2025-03."""
    timestamp = names.column(time_col)
    months = rows.select(F.trunc(timestamp.cast("date"), "month")).distinct().collect()
    for month in sorted(month for (month,) in months):
        in_month = (timestamp >= month) & (timestamp < F.add_months(F.lit(month), 1))
        yield f"{month:%Y-%m}", rows.filter(in_month)
