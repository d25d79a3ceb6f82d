"""Tables that a consumer changes batch by batch.

A consumer keeps its tables as Parquet folders below one output folder.  The file
``current.json`` there says which folders make up each table and which batch was
the last.  A batch writes new folders and then replaces that file, so all of its
tables change at once: readers see a batch whole or not at all, and a batch that is
tried again after a failure starts from where the one before it ended.

Appended tables are merged in levels: eight folders of one size become one of the
next, so that after any number of batches a table is made of a few dozen folders.
Updated tables have one row per key, in buckets of the key; a batch replaces the
buckets it touches.

Folders that are no longer part of a table stay for ``GRACE_SECONDS``, for readers
that have begun, and are then removed by the consumer that made them.  What an
earlier run left is listed by ``unused_folders``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkwatch.operators.keyed import last_per_key
from parkwatch.operators.positions import place
from parkwatch.streaming.runner import file_system, read_text, replace_text

MERGE_FOLDERS = 8
BUCKETS = 64
GRACE_SECONDS = 3600
CURRENT = "current.json"

# Up to this many keys are looked up by Bloom filters and page statistics, more by a join.
LOOKUP_KEYS = 1000
# Small row groups and pages, so that a lookup reads little around each key.
LOOKUP_ROW_GROUP_BYTES = 8 << 20
LOOKUP_PAGE_ROWS = 1000

Merge = Callable[[DataFrame], DataFrame]


def _load(spark: SparkSession, out: str) -> dict:
    found = read_text(spark, f"{out.rstrip('/')}/{CURRENT}")
    return json.loads(found) if found else {"batch": -1, "tables": {}}


def _read(spark: SparkSession, out: str, table: dict, folders: Iterable[dict]) -> DataFrame:
    schema = StructType.fromJson(table["schema"])
    paths = [f"{out.rstrip('/')}/{f['folder']}" for f in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of ``table`` after the last complete batch of the consumer that writes to ``out``."""
    tables = _load(spark, out)["tables"]
    if table not in tables:
        raise ValueError(f"no batch has written {table} to {out} yet")
    return _read(spark, out, tables[table], tables[table]["folders"])


def unused_folders(spark: SparkSession, out: str) -> list[str]:
    """Folders below ``out`` that belong to no table any more; call it while no consumer runs."""
    tables = _load(spark, out)["tables"]
    used = {f["folder"] for t in tables.values() for f in t["folders"]}
    fs, root = file_system(spark, out)
    found = []
    for table in tables:
        for batch in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, table)):
            folder = f"{table}/{batch.getPath().getName()}"
            parts = [f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(batch.getPath()) if s.isDirectory()]
            found += [f"{out.rstrip('/')}/{f}" for f in parts or [folder] if f not in used]
    return sorted(found)


def _once(bits: DataFrame) -> DataFrame:
    return bits.groupBy("source", "block").agg(F.bitmap_or_agg("bits").alias("bits"))


class BatchTables:
    """The tables below ``out``, as one consumer changes them.

    Call ``begin`` for each batch; if it returns true, change the tables and
    ``commit``.  ``checkpoint`` is that of the consumer: with a new one, batches
    are counted from the start again and the tables go on.
    """

    def __init__(self, spark: SparkSession, out: str, checkpoint: str | None = None,
                 merge_folders: int = MERGE_FOLDERS, grace_seconds: float = GRACE_SECONDS):
        self.spark, self.out, self.checkpoint = spark, out.rstrip("/"), checkpoint
        self.merge_folders, self.grace_seconds = merge_folders, grace_seconds
        self.state = _load(spark, out)
        self.batch_id = self.state["batch"]
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []
        self._cached: list[DataFrame] = []

    def begin(self, batch: DataFrame, batch_id: int) -> bool:
        """Start a batch from the last commit; false if it was already complete."""
        self.spark, self.batch_id, self.state = batch.sparkSession, batch_id, _load(self.spark, self.out)
        # Cached rows of a small batch lie in few parts, as its other rows do.
        self.spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
        counted_by = self.checkpoint and json.loads(read_text(self.spark, f"{self.checkpoint}/metadata") or "{}").get("id")
        if self.state.get("counted_by") != counted_by:
            self.state |= {"counted_by": counted_by, "batch": -1}
        return batch_id > self.state["batch"]

    def _save(self) -> None:
        replace_text(self.spark, f"{self.out}/{CURRENT}", json.dumps(self.state))

    def join(self) -> None:
        """Note that the consumer has taken its place in the stream."""
        self.state["joined"] = True
        self._save()

    def commit(self) -> None:
        """Make the changes since ``begin`` visible, all at once."""
        self.state["batch"] = self.batch_id
        self._save()
        while self._cached:
            self._cached.pop().unpersist()
        used = {f["folder"] for t in self.state["tables"].values() for f in t["folders"]}
        used |= {f["folder"] for waiting in self.state.get("outbox", []) for f in waiting["folders"]}
        waiting = {folder for _, folder in self._replaced}
        self._replaced += [(time.time(), folder) for folder in self._made - used - waiting]
        old = [folder for since, folder in self._replaced if since + self.grace_seconds <= time.time()]
        fs, root = file_system(self.spark, self.out)
        for folder in old:
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, folder), True)
        self._made -= set(old)
        self._replaced = [r for r in self._replaced if r[1] not in old]

    def cache(self, rows: DataFrame) -> DataFrame:
        """Keep rows that a batch uses several times until its commit."""
        self._cached.append(rows.persist())
        return rows

    def _folders(self, table: str) -> list[dict]:
        return self.state["tables"].get(table, {"folders": []})["folders"]

    def read(self, table: str, parts: Iterable | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its parts; None before its first batch."""
        if table not in self.state["tables"]:
            return None
        folders = self._folders(table)
        if parts is not None:
            folders = [f for f in folders if f["part"] in set(parts)]
        return _read(self.spark, self.out, self.state["tables"][table], folders)

    def _write(self, table: str, rows: DataFrame, sort: Sequence[str] = ()) -> dict:
        folder = f"{table}/{self.batch_id}-{uuid.uuid4().hex[:8]}"
        self._made.add(folder)
        writer = rows.hint("rebalance").write
        if sort:
            writer = (rows.repartitionByRange(*sort).sortWithinPartitions(*sort).write
                      .option(f"parquet.bloom.filter.enabled#{sort[0]}", True)
                      .option("parquet.bloom.filter.adaptive.enabled", True).option("parquet.bloom.filter.fpp", 0.001)
                      .option("parquet.block.size", LOOKUP_ROW_GROUP_BYTES)
                      .option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS))
        writer.parquet(f"{self.out}/{folder}")
        return {"folder": folder, "level": 0, "part": None}

    def _write_parts(self, table: str, rows: DataFrame, part: Column) -> list[dict]:
        """Write rows to one folder for each value of ``part``."""
        folder = f"{table}/{self.batch_id}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.out}/{folder}")
        fs, root = file_system(self.spark, f"{self.out}/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        self._made |= {f"{folder}/{name}" for name in names}
        return [{"folder": f"{folder}/{name}", "level": 0, "part": name.split("=", 1)[1]} for name in names]

    def _set(self, table: str, schema: StructType, folders: list[dict]) -> None:
        self.state["tables"][table] = {"schema": json.loads(schema.json()), "folders": folders}

    def append(self, table: str, rows: DataFrame, merge: Merge | None = None, sort: Sequence[str] = (),
               part: Column | None = None, deliver: bool = False) -> DataFrame:
        """Add rows to a table, and return them as written.

        ``merge`` reduces the rows of folders that become one.  ``sort`` orders the
        rows of each folder, for ``lookup`` by the first column named.  Rows with
        different values of ``part`` (text) go to different folders.  With
        ``deliver`` the rows are ``undelivered`` from the commit on.
        """
        written = [self._write(table, rows, sort)] if part is None else self._write_parts(table, rows, part)
        folders = [*self._folders(table), *written]
        self._set(table, rows.schema, folders)
        if deliver:
            self.state.setdefault("outbox", []).append({"batch": self.batch_id, "table": table, "folders": written})
        for value in {f["part"] for f in written}:
            level = 0
            while len(same := [f for f in folders if (f["part"], f["level"]) == (value, level)]) >= self.merge_folders:
                together = _read(self.spark, self.out, self.state["tables"][table], same)
                level += 1
                merged = self._write(table, merge(together) if merge else together, sort) | {"part": value, "level": level}
                folders = [f for f in folders if f not in same] + [merged]
        self._set(table, rows.schema, folders)
        return _read(self.spark, self.out, self.state["tables"][table], written)

    def undelivered(self) -> Iterator[tuple[int, DataFrame]]:
        """Committed rows that wait for delivery, batch by batch; call ``delivered`` after each."""
        for waiting in list(self.state.get("outbox", [])):
            yield waiting["batch"], _read(self.spark, self.out, self.state["tables"][waiting["table"]], waiting["folders"])

    def delivered(self) -> None:
        """The first waiting batch has been delivered."""
        self.state["outbox"].pop(0)
        self._save()

    def lookup(self, table: str, column: str, keys: DataFrame) -> DataFrame | None:
        """The rows of a table whose ``column`` is among ``keys``; the table must be sorted by it."""
        rows = self.read(table)
        if rows is None:
            return None
        keys = keys.select(column).distinct()
        few = [k[0] for k in keys.limit(LOOKUP_KEYS + 1).collect()]
        if len(few) > LOOKUP_KEYS:
            return rows.join(keys, column, "left_semi").select(*rows.columns)
        self.spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", LOOKUP_KEYS)
        return rows.where(F.col(column).isin(few))

    def replace(self, table: str, rows: DataFrame, part: Column, replaced: Iterable[str]) -> None:
        """Put rows in place of the ``replaced`` parts of a table."""
        left = [f for f in self._folders(table) if f["part"] not in set(replaced)]
        self._set(table, rows.schema, left + self._write_parts(table, rows, part))

    def upsert(self, table: str, rows: DataFrame, key: str, order: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
        """Merge rows into a table with one row per ``key``: the one with the largest ``order``.

        Returns the changed items as ``before`` (null if new) and ``now``, to be used
        before the commit.  Choose
        ``buckets`` so that one holds about 128 MB of the table.
        """
        bucket = F.pmod(F.hash(key), F.lit(buckets)).cast("string")
        newest = self.cache(last_per_key(rows, [key], order))
        touched = [r[0] for r in newest.select(bucket).distinct().collect()]
        stored = self.read(table, touched)
        if stored is None:
            stored = self.spark.createDataFrame([], rows.schema)
        self.replace(table, last_per_key(stored.unionByName(newest), [key], order), bucket, touched)
        before, now = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in rows.columns]) for side in ("s", "n"))
        same_key = F.col(f"s.{key}") == F.col(f"n.{key}")
        later = F.struct(*[f"n.{c}" for c in order]) > F.struct(*[f"s.{c}" for c in order])
        return (newest.alias("n").join(stored.alias("s"), same_key, "left").where(F.col(f"s.{key}").isNull() | later)
                .select(F.when(F.col(f"s.{key}").isNotNull(), before).alias("before"), now.alias("now")))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The records of a batch that no earlier batch marked as seen."""
        seen = self.read("seen")
        if seen is None:
            return rows
        source, number = place(rows)
        block = F.bitmap_bucket_number(number)
        first, last = rows.agg(F.min(block), F.max(block)).first()
        if first is None:
            return rows
        seen = _once(seen.where(F.col("block").between(first, last)))
        at = F.bitmap_bit_position(number)
        byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        known = F.coalesce(F.getbit(byte, (at % 8).cast("int")), F.lit(0)) == 1
        return (rows.withColumns({"_source": source, "_block": block})
                .join(seen, (F.col("_source") == F.col("source")) & (F.col("_block") == F.col("block")), "left")
                .where(~known).select(*rows.columns))

    def mark_seen(self, rows: DataFrame) -> None:
        """Remember the records of a batch: one bit each, and full blocks compress to almost nothing."""
        source, number = place(rows)
        bits = rows.groupBy(source.alias("source"), F.bitmap_bucket_number(number).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
        self.append("seen", bits, merge=_once)
