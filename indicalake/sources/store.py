"""Versioned Parquet tables under one root, with atomic switches and keyed merges.

Every write goes to a new folder.  One small file added to the log then makes it
current, for several tables at once if need be, so readers see the old tables or
the new ones and never a mixture.  A table may be split into numbered parts, by a
hash of its key or by a column, and a write may replace only some of them.  What
would not change a table is not committed: running a job again grows nothing.
There must be one writer at a time.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicalake.session import materialize, recorded_copies, release

LOG = ("table_name string, part int, version string, row_count long, content string, columns string, "
       "buckets int, run_id string, committed_at long")
WHOLE = -1  # the part of rows without a part number, and of tables that have only one
CODEC = "zstd"  # ids and hashes are hexadecimal text, which codecs without entropy coding leave at full length
VOLATILE = ("processed_at", "_ingestion_timestamp", "_pipeline_run_id")


@dataclass(frozen=True)
class Part:
    """The current version of one part of a table."""

    number: int
    version: str
    row_count: int
    content: str | None
    columns: str
    buckets: int | None = None  # into how many the table is split by its key, if it is


def bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


class TableStore:
    """The tables under ``root``, which all executors must share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()  # folders written by this object, the only ones it deletes
        self._seen: tuple[int, dict[str, dict[int, Part]]] = (0, {})

    def _path(self, path: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def log(self) -> DataFrame:
        path, files = self._path(f"{self.root}/_log")
        if not files.exists(path):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.root}/_log")

    def parts(self, name: str) -> dict[int, Part]:
        """The current parts of a table; a part without rows is kept as such."""
        path, files = self._path(f"{self.root}/_log")
        commits = len(files.listStatus(path)) if files.exists(path) else 0
        if commits != self._seen[0]:  # the log only grows, so its length tells whether it is known
            fields = F.struct("version", "row_count", "content", "columns", "buckets")
            current: dict[str, dict[int, Part]] = {}
            for r in self.log().groupBy("table_name", "part").agg(F.max_by(fields, "committed_at").alias("p")).collect():
                current.setdefault(r.table_name, {})[r.part] = Part(r.part, *r.p)
            self._seen = commits, current
        return self._seen[1].get(name, {})

    def folder(self, name: str, part: Part) -> str:
        return f"{self.root}/{name}/{part.version}/_part={part.number}"

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def read(self, name: str, only: set[int] | None = None) -> DataFrame | None:
        """The current rows of a table or of ``only`` some of its parts; None if it was never written."""
        parts = self.parts(name)
        if not parts:
            return None
        schema = T.StructType.fromJson(json.loads(next(iter(parts.values())).columns))
        folders = [self.folder(name, p) for p in parts.values() if p.row_count and (only is None or p.number in only)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, name: str, rows: DataFrame, part: Column | None, buckets: int | None = None,
               derived: dict[str, Column] | None = None,
               settle: Callable[[DataFrame], DataFrame] = lambda placed: placed) -> dict[int, Part]:
        """Write rows to a new version and describe its parts.

        Buckets are brought to one task each first.  ``settle`` then works on the placed rows, and
        ``derived`` columns are computed from them instead of being moved.
        """
        version, derived = uuid.uuid4().hex, derived or {}
        path = f"{self.root}/{name}/{version}"
        content = lambda of: F.sum(F.xxhash64(*[c for c in of if c not in VOLATILE]).cast("decimal(38,0)")).cast("string")
        self._made.add(path)
        if part is None:
            seen = Observation()
            counted = rows.observe(seen, F.count(F.lit(1)).alias("n"), content(rows.columns).alias("h"))
            counted.write.parquet(f"{path}/_part={WHOLE}", compression=CODEC)
            return {WHOLE: Part(WHOLE, version, seen.get["n"], seen.get["h"], rows.schema.json())}
        split = rows.withColumn("_part", F.coalesce(part, F.lit(WHOLE))).drop(*derived)
        placed = settle(split.repartition("_part") if buckets else split).withColumns(derived)
        placed = placed.select(*[c for c in rows.columns if c in placed.columns], "_part")
        placed.write.partitionBy("_part").parquet(path, compression=CODEC)
        written = self.spark.read.schema(placed.schema).parquet(path)
        stored = written.drop("_part")  # as read back, so that equal tables have equal schemas however they were made
        return {r["_part"]: Part(r["_part"], version, r.n, r.h, stored.schema.json(), buckets)
                for r in written.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), content(stored.columns).alias("h")).collect()}

    def _commit(self, changes: dict[str, list[Part]], run_id: str) -> None:
        now = time.time_ns() // 1000
        rows = [(name, p.number, p.version, p.row_count, p.content, p.columns, p.buckets, run_id, now)
                for name, parts in changes.items() for p in parts]
        if rows:
            self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def publish(self, tables: dict[str, DataFrame], run_id: str, part: Column | None = None,
                key: Sequence[str] | None = None, buckets: int = 64, keep_others: bool = False,
                derived: dict[str, Column] | None = None,
                settle: Callable[[DataFrame], DataFrame] = lambda placed: placed) -> dict[str, int]:
        """Write all ``tables``, then make them current together; returns their row counts.

        With ``part`` the rows are split by that number, with ``key`` by its hash into
        ``buckets``, or as many as the table has already.  ``keep_others`` leaves the parts
        alone that the new rows do not touch.  ``derived`` names columns that follow from the
        others: they are computed where the rows are written.  ``settle`` maps the rows of
        whole buckets, their number in ``_part``, to those to be stored.
        """
        changes, counts = {}, {}
        for name, rows in tables.items():
            old, n = self.parts(name), self.buckets(name, buckets) if key else None
            new = self._write(name, rows, bucket(key, n) if key else part, n, derived, settle)
            gone = {} if keep_others else {i: Part(i, "", 0, None, rows.schema.json(), n) for i in old if i not in new}
            if not old and not new:
                gone = {WHOLE: Part(WHOLE, "", 0, None, rows.schema.json(), n)}
            same = lambda p: p.number in old and (p.row_count, p.content, p.columns) == (
                old[p.number].row_count, old[p.number].content, old[p.number].columns)
            changes[name] = [p for p in (new | gone).values() if not same(p)]
            if new and not any(p.version for p in changes[name]):
                self._delete(f"{self.root}/{name}/{next(iter(new.values())).version}")
            else:
                for p in filter(same, new.values()):
                    self._delete(self.folder(name, p))
            counts[name] = sum(p.row_count for p in (old | new | gone).values())
        self._commit(changes, run_id)
        return counts

    def buckets(self, name: str, if_new: int) -> int:
        """Into how many buckets a table is split; that never changes."""
        return next((p.buckets for p in self.parts(name).values() if p.buckets), if_new)

    def merge(self, name: str, updates: DataFrame, key: Sequence[str], order: str, run_id: str,
              buckets: int = 64, unique: bool = False, derived: dict[str, Column] | None = None) -> int:
        """Upsert: of all rows with one key, stored or new, the greatest by ``order`` stays.

        A new table is split into ``buckets`` by the key's hash.  Stored rows and updates of the
        buckets that updates fall into meet in one exchange, which also places them for the write;
        only buckets that change are replaced.  Merging in another order, in other portions or
        again gives the same table.  ``unique`` says that ``updates`` hold no key twice, and
        ``derived`` is as for ``publish``.  Returns how many rows were added or replaced.
        """
        from indicalake.operators.canonical import keep_extreme
        buckets, derived = self.buckets(name, buckets), derived or {}
        if not unique:
            updates = keep_extreme(updates, key, [order])
        if not self.exists(name):
            return self.publish({name: updates}, run_id, key=key, buckets=buckets, derived=derived)[name]
        won = Observation()

        def settle(placed: DataFrame) -> DataFrame:
            best = keep_extreme(placed, ["_part", *key], [order, "_held"])
            return best.observe(won, F.count_if(~F.col("_held")).alias("n")).drop("_held")

        with recorded_copies() as made:
            new = materialize(updates.withColumn("_part", bucket(key, buckets)).drop(*derived))
            touched = {r[0] for r in new.select("_part").distinct().collect()}
            if touched:
                held = self.read(name, touched).withColumn("_held", F.lit(True))
                both = held.unionByName(new.drop("_part").withColumns({**derived, "_held": F.lit(False)}))
                self.publish({name: both}, run_id, key=key, buckets=buckets, keep_others=True, derived=derived, settle=settle)
            release(self.spark, made)
        return won.get["n"] if touched else 0

    def files(self, name: str) -> list[str]:
        """The data files that readers of the table use."""
        rows = self.read(name)
        return [] if rows is None else rows.inputFiles()

    def compact(self, name: str, run_id: str, file_bytes: int = 128 << 20) -> None:
        """Merge the small files of every part that has more than its size calls for."""
        changes, files = [], Counter(re.search(r"/(\w+)/_part=(-?\d+)/", f).groups() for f in self.files(name))
        for part in self.parts(name).values():
            n_files = files[part.version, str(part.number)]
            if n_files < 2:
                continue
            path, folders = self._path(self.folder(name, part))
            size = folders.getContentSummary(path).getLength()
            wanted = max(1, -(-size // file_bytes))
            if n_files > wanted:
                rows = self.read(name, {part.number}).coalesce(wanted)
                (merged,) = self._write(name, rows, F.lit(part.number), part.buckets).values()
                if (merged.row_count, merged.content) != (part.row_count, part.content):
                    raise RuntimeError(f"part {part.number} of {name} changed while its files were merged")
                changes.append(merged)
        self._commit({name: changes}, run_id)

    def superseded(self, older_than_seconds: float) -> DataFrame:
        """``table_name, part, version, folder`` of what has been replaced for longer than that."""
        after = F.lead("committed_at").over(Window.partitionBy("table_name", "part").orderBy("committed_at"))
        limit = time.time_ns() // 1000 - int(older_than_seconds * 1e6)
        return (self.log().withColumn("until", after).filter((F.col("until") <= limit) & (F.col("version") != ""))
                .select("table_name", "part", "version", F.concat_ws(
                    "/", F.lit(self.root), "table_name", "version", F.concat(F.lit("_part="), "part")).alias("folder")))

    def expire(self, older_than_seconds: float) -> int:
        """Delete superseded versions that this object wrote; returns how many.

        What earlier runs left is only listed, by ``superseded``.
        """
        old = [r for r in self.superseded(older_than_seconds).collect()
               if f"{self.root}/{r.table_name}/{r.version}" in self._made]
        return sum(self._delete(r.folder) for r in old)

    def _delete(self, folder: str) -> bool:
        path, files = self._path(folder)
        return files.delete(path, True)
