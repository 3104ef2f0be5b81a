"""Where jobs write their tables.

Jobs write under a folder that the driver and all executors share: the one the
cluster names in ``spark.checkpoint.dir``, else the context's checkpoint
folder, else one below the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{warehouse.rstrip('/')}/_work"
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


#: How tables of vectors are written.  They are far larger than the texts they come
#: from.  Words recur, and with them vectors that depend on little else: large pages
#: let the compression find them again.  Dictionaries of single floats save nothing.
VECTOR_FILES = {"compression": "zstd", "parquet.page.size": str(8 << 20), "parquet.enable.dictionary#vector.list.element": "false"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", options: dict[str, str] | None = None) -> DataFrame:
    """Write a Parquet table and return it read back from storage."""
    schema = df.schema
    df.write.mode(mode).options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_bytes(spark: SparkSession, path: str, content: memoryview, piece: int = 1 << 22) -> str:
    """Write a new file to the cluster's file system; returns its full address."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        for at in range(0, len(content), piece):
            out.write(bytes(content[at : at + piece]))
    finally:
        out.close()
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")
