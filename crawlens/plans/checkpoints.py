"""Durable, restartable intermediate tables.

A checkpoint folder holds attempts ``attempt-<id>/`` and, once an attempt has
been fully written, a marker ``_COMPLETE`` naming it.  A restarted job reads
the named attempt; attempts without a marker (a job stopped mid-write) are
ignored and a new attempt is written beside them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlens.session import path_exists, read_marker, write_marker

MARKER = "_COMPLETE"


def _read_marker(spark: SparkSession, folder: str) -> str | None:
    name = (read_marker(spark, f"{folder}/{MARKER}") or "").strip()
    if not name or not path_exists(spark, f"{folder}/{name}/_SUCCESS"):
        return None
    return name


def complete_checkpoint(spark: SparkSession, folder: str) -> str | None:
    """Path of the completed attempt in ``folder``, or None."""
    name = _read_marker(spark, folder)
    return f"{folder}/{name}" if name else None


def write_checkpoint(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt, then mark it complete; returns its path."""
    name = f"attempt-{uuid.uuid4().hex[:12]}"
    path = f"{folder}/{name}"
    df.write.mode("error").parquet(path)
    write_marker(df.sparkSession, f"{folder}/{MARKER}", name)
    return path


def checkpointed(spark: SparkSession, folder: str, compute, schema: StructType) -> tuple[DataFrame, bool]:
    """Read the complete checkpoint in ``folder``, or compute and write one.

    Returns the table read back from storage and whether it was reused.
    ``compute`` is only called when no complete checkpoint exists.
    """
    done = complete_checkpoint(spark, folder)
    reused = done is not None
    if not reused:
        done = write_checkpoint(compute(), folder)
    return spark.read.schema(schema).parquet(done), reused
