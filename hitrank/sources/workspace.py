"""Working folders for jobs that write and read back intermediate data.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage that every executor and the driver can reach.
Only when the session runs in local mode and names no folder does the
library create one on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="hitrank-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/hitrank-{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _open_folder(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    return path, fs


def move_files(spark: SparkSession, source: str, folder: str) -> None:
    """Move the finished files of ``source`` into ``folder`` and mark it complete, as Spark's writers do."""
    path, fs = _open_folder(spark, folder)
    for file in fs.listStatus(path(source)):
        if not fs.rename(file.getPath(), path(folder, file.getPath().getName())):
            raise OSError(f"cannot move {file.getPath()} to {folder}")
    fs.create(path(folder, "_SUCCESS"), True).close()


def write_text_file(spark: SparkSession, folder: str, text: str) -> None:
    """Write one small text file into ``folder`` and mark it complete, as Spark's writers do."""
    path, fs = _open_folder(spark, folder)
    out = fs.create(path(folder, f"part-00000-{uuid.uuid4()}.csv"))
    out.write(bytearray(text.encode()))
    out.close()
    fs.create(path(folder, "_SUCCESS"), True).close()
