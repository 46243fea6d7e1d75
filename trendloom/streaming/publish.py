"""Moving finished snapshot files to the folder names that their readers expect."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# One letter for each kind stands before a window's end, as in keywords/k-1456790400000.
LETTERS = {"keywords": "k", "tweets": "t", "places": "p", "hashtags": "h"}
_STAGED = re.compile(r"/kind=([^/]+)/window_ms=([0-9]+)\Z")


def publish_snapshots(spark: SparkSession, staged: str, out: str) -> None:
    """Move each folder ``staged/kind=<kind>/window_ms=<ms>`` to ``out/<kind>/<letter>-<ms>``.

    An earlier folder of that name first moves to ``staged/replaced``, which goes when the
    next batch overwrites ``staged``. If the job fails in between, its repeated batch puts
    the windows there again. Spark can only write folders named after columns, hence this
    step on the driver: one or two renames for each window that a batch has touched.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{staged}/kind=*/window_ms=*")
    store = pattern.getFileSystem(context._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not store.rename(path(source), path(target)):
            raise OSError(f"cannot move {source} to {target}")

    for kind in LETTERS:
        store.mkdirs(path(f"{out}/{kind}"))
        store.mkdirs(path(f"{staged}/replaced/{kind}"))
    for folder in [status.getPath().toString() for status in store.globStatus(pattern) or []]:
        kind, ms = _STAGED.search(folder).groups()
        target = f"{out}/{kind}/{LETTERS[kind]}-{ms}"
        if store.exists(path(target)):
            move(target, f"{staged}/replaced/{kind}/{ms}")
        move(folder, target)
