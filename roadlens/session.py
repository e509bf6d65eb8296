"""Session and shared-storage helpers.

Every job that persists data (the model, streaming checkpoints, written
reports) writes below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors (HDFS, S3, a cluster file system),
so that a lost executor never loses state that a later stage needs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def get_session(app_name: str = "roadlens", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # The streams keep a key for each line or accident: on disk, not on the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Split the code that Spark generates for wide projections into methods that the JVM compiles.

    Methods of more than 8,000 bytes are interpreted, which makes cleaning a line much slower.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no cluster storage;
        # its own temporary folder is shared by all of its executor threads.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


# Version of the stored layout (model tables, stream state, landed batches).
# It is part of every work path, so state written by a release whose
# builders differ is never reused by this one.
STORAGE_LAYOUT = "layout-10"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, under this library's own namespace."""
    return "/".join([shared_dir(spark), "roadlens", STORAGE_LAYOUT, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


#: Folders that this run made itself.
_MADE: set[str] = set()


def new_path(spark: SparkSession, path: str) -> str:
    """A folder that the calling job is about to make, and may later delete."""
    if path_exists(spark, path):
        raise FileExistsError(path)
    _MADE.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether this run made the folder, or one that it lies in."""
    return any(path == p or path.startswith(f"{p}/") for p in _MADE)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself; refuse any other."""
    if not made_here(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


# How Hadoop prints the status of a file.
_FILE_STATUS = re.compile(r"path=([^;]*); isDirectory=false; length=(\d+);[^}]*?modification_time=(\d+)")


def input_fingerprint(spark: SparkSession, files: list[str]) -> str:
    """Identity of input files (``DataFrame.inputFiles()``): their names, sizes and modification times.

    A finished build is reused only when the input it was built from has not
    changed; the fingerprint is stored with the build's completion marker.
    Each folder is listed once, in one call. A file that isn't there is an error.
    """
    jvm = spark.sparkContext._jvm
    wanted = {unquote(urlsplit(f).path) for f in files}
    found: dict[str, tuple] = {}
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for name, size, changed in _FILE_STATUS.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(path))):
            found[re.sub("^[a-z0-9+.-]+:(//[^/]*)?", "", name)] = (size, changed)
    if missing := wanted - found.keys():
        raise FileNotFoundError(f"{len(missing)} input files are not there, such as {min(missing)}")
    return hashlib.sha1(repr(sorted((f, *found[f]) for f in wanted)).encode()).hexdigest()


def source_key(*parts: str) -> str:
    """A short name for a source, such as a table's path; it stays when files are added to it."""
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    The few steps that run Python on executors (export-file parsing, cluster
    link tests) call this first; the package's sources are zipped once per
    application and distributed with ``SparkContext.addPyFile``, so jobs
    also run where the package is not installed on the workers.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import roadlens

    package = os.path.dirname(os.path.abspath(roadlens.__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlens-code-"), "roadlens.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
