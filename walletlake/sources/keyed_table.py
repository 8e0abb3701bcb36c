"""A stored table whose rows can be inserted, replaced and deleted by key.

Rows lie in hash buckets of their key.  A change writes new files for the buckets that it
touches, in place of the old ones or beside them, and then a new state file, which lists where
the current rows of every bucket are.  That last, small write makes the change visible as a whole:
a job that stops before it has changed nothing, and readers of the state before go on reading the
files they started with.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.session import materialize

BUCKETS = 16
_BUCKET = "__bucket"


class KeyedTable:
    """Rows under ``root``, on storage that driver and executors share.  One writer at a time.

    ``note`` is what the last change was labelled with, any value that JSON can hold; it is saved
    together with the rows, so a job finds out where to go on after a stop.  The number of
    buckets is fixed by the first change; each should hold up to about a million rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self._made: set[str] = set()                # folders written by this object
        self._state = self._load() or {"version": 0, "note": None, "schema": None, "buckets": buckets, "folders": {}}
        self._earlier: dict = {}

    # -- state files

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _load(self) -> dict | None:
        pattern, files = self._path("state-*.json")
        found = [f.getPath() for f in files.globStatus(pattern) or []]
        if not found:
            return None
        latest = max(found, key=lambda p: int(p.getName()[6:-5]))
        stream = files.open(latest)
        try:
            state = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        # A table that was never appended to may name one folder a bucket, not a list.
        return state | {"folders": {b: [f] if isinstance(f, str) else f for b, f in state["folders"].items()}}

    def _commit(self, state: dict) -> None:
        written, files = self._path(f"_writing-{uuid.uuid4().hex}")
        out = files.create(written)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not files.rename(written, self._path(f"state-{state['version']}.json")[0]):
            raise RuntimeError(f"another writer has changed {self.root}")
        self._earlier, self._state = self._state["folders"], state
        # Files of this and the last state stay, for readers; older ones go if this object made them.
        for folder in self._made.difference(*self._earlier.values(), *state["folders"].values()):
            files.delete(self._path(folder)[0], True)
            self._made.remove(folder)

    # -- reading

    @property
    def note(self):
        return self._state["note"]

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, of some buckets if told."""
        if not self.exists:
            raise FileNotFoundError(f"no table under {self.root}")
        schema = T.StructType.fromJson(self._state["schema"])
        wanted = self._state["folders"] if buckets is None else map(str, buckets)
        paths = [f"{self.root}/{folder}/{_BUCKET}={b}" for b in wanted for folder in self._state["folders"].get(b, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @property
    def layers(self) -> int:
        """How many changes the rows of a bucket are spread over, at most."""
        return max(map(len, self._state["folders"].values()), default=0)

    # -- changing

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._state["buckets"])).cast("int")

    def _add(self, rows: DataFrame, note, kept: dict[str, list[str]]) -> None:
        """Write ``rows`` and make them current, beside those in the folders of ``kept``."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        bucketed = rows.withColumn(_BUCKET, self._bucket())
        # With one bucket, rows can stay in the tasks that they are in.
        ((bucketed.hint("rebalance", F.col(_BUCKET)) if self._state["buckets"] > 1 else bucketed)
         .write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}"))
        pattern, files = self._path(f"{folder}/{_BUCKET}=*")
        filled = {f.getPath().getName().split("=")[1] for f in files.globStatus(pattern) or []}
        self._commit(self._state | {"version": self._state["version"] + 1, "note": note, "schema": rows.schema.jsonValue(),
                                    "folders": kept | {b: [*kept.get(b, []), folder] for b in filled}})

    def append(self, rows: DataFrame, note) -> None:
        """Add ``rows`` without reading or rewriting what is there; keys may then repeat.

        Each call adds a layer of files; ``change`` puts the layers of a bucket together again.
        """
        self._add(rows.to(T.StructType.fromJson(self._state["schema"])) if self.exists else rows, note, self._state["folders"])

    def change(self, rows: DataFrame, note, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of all buckets that ``rows`` touches by ``combine(current rows, rows)``.

        ``combine`` must keep the keys it doesn't know and return the table's columns.
        """
        rows = materialize(rows.withColumn(_BUCKET, self._bucket()), "table-changes")
        touched = [r[0] for r in rows.select(_BUCKET).distinct().collect()]           # at most one for each bucket
        rows = rows.drop(_BUCKET)
        current = self.read(touched) if self.exists else combine(rows, rows).limit(0)
        self._add(combine(current, rows), note, {b: f for b, f in self._state["folders"].items() if int(b) not in touched})

    def upsert(self, rows: DataFrame, note, deleted: str | None = None) -> None:
        """Insert ``rows``, each in place of the row with the same key, if there is one.

        ``deleted`` names a boolean column of ``rows`` that is true where the row with that key
        is to go; the column itself isn't stored.  Keys of ``rows`` must be unique.
        """
        def replace(current: DataFrame, rows: DataFrame) -> DataFrame:
            renamed = rows.select(*(F.col(k).alias(f"__new_{k}") for k in self.keys))
            same = [F.col(k).eqNullSafe(F.col(f"__new_{k}")) for k in self.keys]
            new = rows.where(~F.col(deleted)).drop(deleted) if deleted else rows
            return (current.drop(deleted) if deleted else current).join(renamed, same, "left_anti").unionByName(new)

        self.change(rows, note, replace)
