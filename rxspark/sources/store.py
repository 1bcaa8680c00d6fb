"""Versioned Parquet tables on shared storage.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads deletes the input first. So every write goes to a new version
folder `<root>/<table>/v<NNNNNN>-<random>`, and a version becomes current only once
Spark's output committer has written its `_SUCCESS` marker. A failed or interrupted
write therefore leaves the previous version current: updates are all-or-nothing,
and a reader never sees a half-written table. Rows added to a version later lie in folders of their own
beside it and appear in one step, too, also where they belong to several tables.

A change log is the streaming counterpart: one folder per micro-batch
(`b<NNNNNNNNNN>-<random>`), each written once and counted once committed, plus an
optional compacted base that later reads start from.

The root lies in the shared folder the cluster names in `spark.checkpoint.dir`,
so that every executor sees the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxspark.parallel import in_parallel

_VERSION = re.compile(r"^v(\d{6,})-[0-9a-f]{8}$")
_BATCH = re.compile(r"^b(\d{10,})-[0-9a-f]{8}$")


class _FileSystem:
    """The few Hadoop FileSystem calls the store needs, for any URI scheme."""

    def __init__(self, spark: SparkSession, uri: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(uri).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, uri: str) -> bool:
        return bool(self._fs.exists(self._path_cls(uri)))

    def is_file(self, uri: str) -> bool:
        path = self._path_cls(uri)
        return bool(self._fs.exists(path)) and bool(self._fs.getFileStatus(path).isFile())

    def children(self, uri: str) -> list[str]:
        path = self._path_cls(uri)
        if not self._fs.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(path)]

    def write_text(self, uri: str, text: str) -> None:
        stream = self._fs.create(self._path_cls(uri), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, uri: str) -> str | None:
        path = self._path_cls(uri)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            chunks = []
            buf = bytearray(65536)
            while True:
                n = stream.read(buf)
                if n is None or n < 0:
                    break
                chunks.append(bytes(buf[:n]))
            return b"".join(chunks).decode("utf-8")
        finally:
            stream.close()


def is_file(spark: SparkSession, uri: str) -> bool:
    """Whether `uri` names a single file rather than a folder."""
    return _FileSystem(spark, uri).is_file(uri)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialized data: `spark.checkpoint.dir`.

    When the session names none and runs in local mode (tests, a laptop), a fresh
    local folder is taken and set as the checkpoint folder. On a cluster the
    setting is required, because a machine-local folder is not seen by executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="rxspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: it needs a checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows again (generated row
    ids, sampled range boundaries), and where a lost executor must not cause a
    nondeterministic recomputation: the checkpointed rows are read back from the
    shared folder instead of being recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/rxspark-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def with_known_size(df: DataFrame) -> DataFrame:
    """Compute `df` once into files, whose size Spark knows when it plans a join.

    For the few rows that a filter leaves of a large table. Spark expects as many as before the
    filter and shuffles the other side of the join, too; from files it broadcasts them as long as
    they are below its broadcast threshold, and shuffles both sides only beyond.
    """
    path = new_run_root(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    """Versioned tables under one root folder.

    Version folders are named `v<NNNNNN>-<random>`: every write goes to a folder
    that did not exist before, so a retried write never meets the leftovers of
    a failed one, and nothing is ever overwritten or deleted. A version counts
    once its `_SUCCESS` marker exists. One job writes a given table at a time;
    different tables may be written concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Store":
        return cls(spark, new_run_root(spark, job))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[tuple[int, str]]:
        """Version and folder of every started version of a table, newest first, in one listing."""
        found = [(int(m.group(1)), child) for child in self._fs.children(self.table_dir(name))
                 if (m := _VERSION.match(child))]
        return [(v, f"{self.table_dir(name)}/{child}") for v, child in sorted(found, key=lambda f: (-f[0], f[1]))]

    def _complete(self, folder: str) -> bool:
        return self._fs.exists(f"{folder}/_SUCCESS")

    def versions(self, name: str) -> list[int]:
        """All committed versions of a table."""
        return sorted({v for v, folder in self._folders(name) if self._complete(folder)})

    def version_path(self, name: str, version: int | None = None, below: int | None = None) -> str | None:
        """Folder of `version`, or of the newest version (below `below`, if given).

        Only folders that may be the answer are looked into, however old the table is.
        """
        return next((folder for v, folder in self._folders(name)
                     if (version is None or v == version) and (below is None or v < below) and self._complete(folder)),
                    None)

    def current_path(self, name: str) -> str | None:
        return self.version_path(name)

    def exists(self, name: str, version: int | None = None) -> bool:
        return self.version_path(name, version) is not None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              fmt: str = "parquet", version: int | None = None, **options: str) -> str:
        """Write `df` as a new version of `name` (the next one by default); return its folder.

        The folder is new, so nothing that `df` reads can be overwritten. The
        version is current once the write commits; if it fails, the previous one
        stays current.
        """
        if version is None:
            found = self._folders(name)
            version = found[0][0] + 1 if found else 1
        path = f"{self.table_dir(name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of `df` to a stored table, matching columns by name. Nothing is deduplicated."""
        self.append_together({name: df})

    def append_together(self, frames: Mapping[str, DataFrame]) -> None:
        """Add rows to several tables in one step: all of them appear, or none.

        The rows of each table are written to a folder of their own beside its current version.
        Readers count these folders only once the marker that they share exists, and it is
        written last. A table that does not exist yet is created.
        """
        addition = uuid.uuid4().hex

        def add(name: str, df: DataFrame) -> None:
            path = self.current_path(name) or self.write(name, df.limit(0))
            stored = self.spark.read.parquet(path).schema
            aligned = df.select(*[F.col(f.name).cast(f.dataType) for f in stored.fields])
            aligned.write.mode("errorifexists").parquet(f"{path}.{addition}")

        in_parallel(*[lambda name=name, df=df: add(name, df) for name, df in frames.items()])
        self._fs.write_text(f"{self.root}/_added/{addition}", "")

    def _with_additions(self, path: str) -> list[str]:
        """The folder of a version and those of the rows added to it since."""
        table, version = path.rsplit("/", 1)
        added = [child for child in self._fs.children(table) if child.startswith(f"{version}.")]
        return [path, *(f"{table}/{child}" for child in sorted(added)
                        if self._fs.exists(f"{self.root}/_added/{child.rsplit('.', 1)[1]}"))]

    def read(self, name: str, schema: StructType | str | None = None, fmt: str = "parquet",
             version: int | None = None, below: int | None = None, **options: str) -> DataFrame:
        path = self.version_path(name, version, below)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self._with_additions(path))

    def committed_batches(self, name: str) -> dict[int, str]:
        """Committed micro-batch folders of a change log, by batch id."""
        found: dict[int, str] = {}
        for child in sorted(self._fs.children(self.table_dir(name))):
            m = _BATCH.match(child)
            if m and self._fs.exists(f"{self.table_dir(name)}/{child}/_SUCCESS"):
                found.setdefault(int(m.group(1)), f"{self.table_dir(name)}/{child}")
        return found

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Whether the change log `name` holds this micro-batch."""
        started = f"b{batch_id:010d}-"
        return any(child.startswith(started) and self._complete(f"{self.table_dir(name)}/{child}")
                   for child in self._fs.children(self.table_dir(name)))

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> str:
        """Add the rows of one micro-batch to the change log `name`, in a new folder."""
        path = f"{self.table_dir(name)}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_batches(self, name: str, schema: StructType | str) -> DataFrame:
        """The committed micro-batches of a change log not yet folded into its compacted base.

        After `compact_batches`, the base (a version of `<name>_base` that holds the
        log up to some batch) is read first, then only the batches after it.
        """
        through, paths = -1, []
        base = next(((v, f) for v, f in self._folders(f"{name}_base") if self._complete(f)), None)
        if base:
            through = base[0] - 1
            paths.append(base[1])
        paths += [p for b, p in sorted(self.committed_batches(name).items()) if b > through]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact_batches(self, name: str, schema: StructType | str, latest) -> None:
        """Fold the change log into a base table: `latest(rows)` keeps the current rows.

        The base is written as version (last batch id + 1) of `<name>_base`, so
        readers skip every batch it covers. Nothing is deleted.
        """
        batches = self.committed_batches(name)
        if not batches:
            return
        last = max(batches)
        if self.exists(f"{name}_base", last + 1):
            return
        self.write(f"{name}_base", latest(self.read_batches(name, schema)), version=last + 1)

    def path(self, name: str) -> str:
        """A folder under the root for data that Spark manages itself (stream sinks, checkpoints)."""
        return f"{self.root}/{name}"
