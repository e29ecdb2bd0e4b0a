"""Where jobs keep tables, checkpoints and stream state.

Jobs write under the folder named by ``spark.checkpoint.dir`` (a shared, cluster-visible
path). Only a local-mode session without that setting gets a fresh local folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder when running on a cluster")
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="fleetlens-")
        root = _LOCAL_ROOTS[sc.applicationId]
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that owns ``path`` and the path in it, whatever its scheme."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = hadoop_path(spark, path)
    return fs.exists(target)


def input_version(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files at ``path``: their names, sizes and times of change."""
    fs, target = hadoop_path(spark, path)
    files, found = fs.listFiles(target, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: nothing in it predates the run."""
    path = f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    fs, target = hadoop_path(spark, path)
    fs.mkdirs(target)
    return path


def stored(spark: SparkSession, df, name: str):
    """``df`` written to a fresh shared folder and read back: cuts lineage, survives lost executors."""
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
