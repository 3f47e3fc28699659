"""Build constant column expressions once per Spark context.

An unresolved column expression does not depend on any DataFrame, so the long
select lists of the curation jobs can be built once and reused by every job
that runs in the same context. Building them costs hundreds of calls into the
JVM each time; reusing them keeps job set-up on the driver short.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    """Memoise ``fn(*args)`` (hashable args) per active Spark context."""
    memo: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        key = (SparkContext._active_spark_context, args)
        if key not in memo:
            if len(memo) > 256:
                memo.clear()
            memo[key] = fn(*args)
        return memo[key]

    return wrapper
