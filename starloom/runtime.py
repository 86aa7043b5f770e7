"""Session-level helpers: where lineage is cut and where scratch tables go.

Jobs that need a stable intermediate (dense ids, load-order numbering) cut
lineage with ``DataFrame.checkpoint()``, which writes to the shared folder the
cluster names in ``spark.checkpoint.dir``. That location survives executor
loss, unlike executor-local storage, so a lost task never recomputes an
intermediate differently from the one already used.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# Names that stand in an address as they are, but for spaces.
_PLAIN_NAME = re.compile(r"[A-Za-z0-9_][A-Za-z0-9_.() -]*")


class MissingCheckpointDir(RuntimeError):
    """Raised when the session has no shared checkpoint folder configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, from the context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a shared folder (for example on the cluster's "
        "distributed file system) before running starloom jobs"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return posixpath.join(base, f"starloom-{purpose}-{uuid.uuid4().hex}")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it from there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_uris(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Each file's full address, which tells files of one name apart.

    Scans report the same in ``_metadata.file_path``, but for the number of slashes
    after ``file:``, which is one here. Files with plain names are addressed through their
    folder, which is looked up once, since a delivery has many files in few folders.
    """

    def address(path: str) -> str:
        fs, p = _fs_path(spark, path)
        return re.sub("^file:/+", "file:/", fs.makeQualified(p).toUri().toString())

    folders: dict[str, str] = {}
    found = []
    for path in paths:
        folder, name = posixpath.split(path)
        if folder.strip("/") and _PLAIN_NAME.fullmatch(name):
            if folder not in folders:
                folders[folder] = address(folder)
            found.append(f"{folders[folder].rstrip('/')}/{name.replace(' ', '%20')}")
        else:
            found.append(address(path))
    return found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    fs, p = _fs_path(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write a small UTF-8 text file (markers, ledgers) in one create call."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file written by :func:`write_text_file`."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
