"""Small helpers over the cluster file system (HDFS, object stores, local).

They go through Hadoop's ``FileSystem`` so that a path means the same thing to
the driver and to the executors, whatever the scheme.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Path and length of every file in ``folder``, but for hidden ones and those in folders below."""
    fs, hpath = _fs_and_path(spark, folder)
    files = [status for status in fs.listStatus(hpath) if status.isFile()]
    return {f.getPath().toString(): f.getLen() for f in files if f.getPath().getName()[0] not in "._"}


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the output of a finished Spark write.

    Spark's file committer writes ``_SUCCESS`` only after every task's output
    has been moved into place, so a folder without it is a stopped write.
    """
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def join_path(*parts: str) -> str:
    """Join path parts with single slashes, keeping a scheme such as ``s3a://``."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = out + "/" + part.strip("/")
    return out


_LOCAL_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs put working data (cut lineage, staging tables, default model stores)
    under it. The setting is read from the session (``spark.checkpoint.dir``,
    or a checkpoint folder set on the context). Only a local session without
    one gets a fresh folder of its own, kept for the session's life; a cluster
    session without it is an error, never a silent fall back to a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for working data")
        root = tempfile.mkdtemp(prefix="claimrate-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(join_path(str(root), "checkpoints"))
    return str(root)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing the
    plan from the source.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared working folder.

    Later joins know its true size, later steps read only the columns they
    use, and wide rows take a fraction of what a checkpoint of them does.
    """
    path = join_path(scratch_root(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    it = fs.listFiles(hpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(parts))
