"""Session-level helpers: the shared checkpoint folder and scratch folders under it.

The checkpoint folder is whatever the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or object storage). Where that is unset, it is a
folder of the session's warehouse, which all executors share too. The library never
picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from its configuration if need be."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/wordbond-{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Survives the loss of executors, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
