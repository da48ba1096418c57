"""Session-level helpers: the shared work folder and table loading."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_fallback_root: str | None = None


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep tables and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must be set: a folder
    on one machine is not visible to the executors.  Only a local-mode session
    without the setting (a laptop or a unit test) gets a private folder, also
    registered as the checkpoint folder.
    """
    global _fallback_root
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if _fallback_root is None:
        _fallback_root = tempfile.mkdtemp(prefix="tillcast-")
        log.warning("spark.checkpoint.dir is unset; using %s", _fallback_root)
    spark.sparkContext.setCheckpointDir(_fallback_root + "/checkpoints")
    return _fallback_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a named job."""
    return f"{shared_root(spark)}/tillcast-runs/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Used before a job overwrites a table that its own input reads, so the
    write no longer depends on the files it replaces.  A written table
    survives the loss of any executor, is columnar and compressed, and is
    computed once (``DataFrame.checkpoint`` would compute the plan twice and
    store serialized rows).  Pair with ``drop_scratch`` once the consuming
    write has finished.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tillcast-scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_paths(df: DataFrame) -> list[str]:
    """Scratch tables (made by ``cut_lineage``) that ``df`` reads."""
    return [p for p in df.inputFiles() if "/tillcast-scratch/" in p]


def drop_scratch(spark: SparkSession, df: DataFrame) -> None:
    """Delete the scratch table behind a ``cut_lineage`` result.

    Only folders this library made under ``tillcast-scratch`` are removed.
    """
    roots = {p.split("/tillcast-scratch/")[0] + "/tillcast-scratch/" + p.split("/tillcast-scratch/")[1].split("/")[0]
             for p in scratch_paths(df)}
    if not roots:
        return
    for root in roots:
        delete_folder(spark, root)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
