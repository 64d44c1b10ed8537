"""Where shared intermediate data lives.

Checkpoints and the stores that jobs append to must sit on a file system that
every executor sees.  A cluster names that folder in ``spark.checkpoint.dir``;
this module reads it from the session and only makes a folder of its own when
the setting is absent (a local session, a test).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stores.

    The folder comes from ``spark.checkpoint.dir``, or else from
    ``SparkContext.setCheckpointDir``.  A local session without either gets a new
    local folder, once per application, which also becomes its checkpoint
    folder; on a cluster, where executors could not see it, that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        base = configured.rstrip("/")
    else:
        base = _LOCAL_DIRS.get(sc.applicationId) or sc.getCheckpointDir()
        if base is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
            base = tempfile.mkdtemp(prefix="cadenza-")
            _LOCAL_DIRS[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must not be recomputed differently (sampled range
    bounds, random draws) or where it would otherwise grow without bound.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` does.

    Operators that run Python on executors (pandas functions) call this once
    per application: the package is zipped on the driver and registered
    with ``addPyFile``.  Spark's file server hands the archive to every
    executor, so executors never read the driver's folder; no data is kept
    there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cadenza-code-"), "cadenza.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def spread(df, *keys):
    """Repartition work-heavy rows over every core of the cluster.

    For rows whose processing costs far more than their bytes suggest
    (tensors that grow when rendered, model training tables), partitions
    sized from the input would leave most cores idle.  An explicit partition
    count is kept as it is by adaptive execution: twice the default parallelism, or the
    session's number of shuffle partitions, which grows with the data, if that is more.
    """
    spark = df.sparkSession
    n = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys) if keys else df.repartition(n)
