"""Session preparation shared by the operators."""

from __future__ import annotations

import gc
import os

from pyspark.sql import SparkSession

import cohortlens
from cohortlens.session import checkpoint_root


def prepare(spark: SparkSession) -> None:
    """Make checkpoints go to the shared folder and let Python workers import this package.

    Workers start in a folder of their own. Where the package is not installed
    but lies on a path that they share with the driver, they need that path.
    """
    checkpoint_root(spark)
    root = os.path.dirname(os.path.dirname(os.path.abspath(cohortlens.__file__)))
    env = spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [env.get("PYTHONPATH"), root]))


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files that no table in use needs any more.

    Spark does so when the driver's JVM collects garbage, which may be long after a
    step has ended. An operator of many steps asks for it, so that its disk use
    follows its largest step and not their sum.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
