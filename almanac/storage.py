"""Where jobs keep the tables and checkpoints they write.

Jobs never invent machine-local folders: they work under the shared folder the
session names in ``spark.checkpoint.dir`` (the folder a cluster configures for
reliable checkpoints).  When a session has no such folder, one is derived from
``spark.sql.warehouse.dir`` and registered as the checkpoint folder, so that
``DataFrame.checkpoint`` works the same way in every job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job output."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for ``name`` that is private to this Spark application and,
    when given, to the ``source`` its content is built from.

    Reruns inside one application on the same source address the same
    folder, so overwrite and restart semantics can be observed; other
    applications and other sources never collide with it.
    """
    app = spark.sparkContext.applicationId
    parts = [f"almanac-{app}"]
    if source is not None:
        parts.append(f"src-{source_tag(source)}")
    return _join(shared_root(spark), *parts, name)


def source_tag(source: str) -> str:
    """A short stable tag naming a source folder."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never used folder for ``name`` under the run folder."""
    return _join(run_folder(spark, name), uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it more than once.

    With adaptive execution Spark does not always reuse an exchange between
    two branches of one plan, so a silver or panel table used twice would be
    rebuilt from the raw scan twice.  Writing it once to the shared
    checkpoint folder is cheaper than a second scan and shuffle of the raw
    rows, and the copy survives lost executors."""
    return reliable_checkpoint(df)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must be evaluated exactly once (for example, after a
    sampled range partitioning) and must survive the loss of executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it as the table read back.

    For jobs that go through many rounds.  A checkpoint keeps what Spark has
    inferred about the columns, and joining such tables again and again doubles
    that each time, until planning runs out of memory; a table read back starts
    anew."""
    folder = fresh_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, computed once and marked for broadcasting if it has at most
    ``rows`` rows.

    For the smaller side of a join, such as one row of totals per year: without
    the mark Spark shuffles the large side by year before it sees how small the
    other is, and a year's rows then meet in one task."""
    df = reliable_checkpoint(df)
    return F.broadcast(df) if df.count() <= rows else df
