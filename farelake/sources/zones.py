"""The typed transformed zone, derived once from a raw export and shared by every report.

Reports read typed Parquet (vectorised, column-pruned) instead of re-parsing the raw text.
The zone lives under the shared folder, named by a fingerprint of the export's files (path,
size and modification time of each), so a changed export gets a new zone. It is written to
a private folder first and then renamed into place, so readers never see a partial zone and
concurrent builders cannot mix their files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, sorted; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: their names, sizes and modification times."""
    fs, hpath = _fs(spark, path)
    it = fs.listFiles(hpath, True)
    parts = []
    while it.hasNext():
        status = it.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:24]


def derived_zone(
    spark: SparkSession,
    source_path: str,
    name: str,
    build: Callable[[], DataFrame],
) -> str:
    """The folder of zone ``name`` derived from ``source_path``, building it if absent.

    ``build`` returns the DataFrame to store; it runs only when no complete zone exists for
    the current state of the source files.
    """
    root = f"{shared_dir(spark)}/farelake/zones/{name}"
    target = f"{root}/{fingerprint(spark, source_path)}"
    fs, htarget = _fs(spark, target)
    # A zone folder only appears by renaming a finished staging folder, so it is complete.
    if fs.exists(htarget):
        return target
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    build().write.mode("overwrite").parquet(staging)
    _, hstaging = _fs(spark, staging)
    published = not fs.exists(htarget) and fs.rename(hstaging, htarget)
    if not published:
        fs.delete(hstaging, True)
        if not fs.exists(htarget):
            raise RuntimeError(f"could not publish zone {target}")
    return target
