"""Delivered CSV files as raw account rows.

Each delivered file has its own delimiter, encoding and header spelling (the
manifest records them).  Files are grouped by that format, so one Spark read
covers every file of a format; header cells are normalised into column names
and mapped onto the raw schema by name, so columns may be missing, extra or
in another order.  Every text stays as delivered; the file of each row comes
from the scan's file metadata.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.text import normalise_header_text
from almanac.sources.tables import RAW_COLUMNS, RAW_SCHEMA

# Manifest encoding names and the charset names Spark's CSV reader accepts.
CHARSETS = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "utf-8": "UTF-8", "utf8": "UTF-8"}


def _normalised_path(c: F.Column) -> F.Column:
    """A path without its scheme and with percent-encoding undone, so that a
    scan's file URI and a manifest path compare equal."""
    return F.regexp_replace(F.url_decode(c), r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def column_of_cell(cell: str | None) -> str:
    """The column that a header cell names; doubled inner spaces count as one."""
    return re.sub("_+", "_", normalise_header_text(cell or ""))


def read_delivered_csv(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    keep_empty_strings: bool = True,
) -> DataFrame:
    """Raw rows of every delivered file under ``root`` (the manifest's paths
    are relative to it).  Columns a file lacks are NULL; extra columns are
    dropped, and so are later ones of the same name (``headers.set_aside`` lists
    files in which that matters); a missing file fails the read.

    With ``keep_empty_strings`` an unquoted empty field is NULL and a quoted
    one ("") an empty string, as Spark's own CSV writer writes them; without
    it both are NULL."""
    root = root.rstrip("/")
    formats = (
        files.groupBy("delimiter", "encoding", "raw_headers")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    parts = []
    for fmt in formats:
        names = [column_of_cell(h) for h in fmt.raw_headers]
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        scan = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("sep", fmt.delimiter)
            .option("encoding", CHARSETS.get(fmt.encoding.lower(), fmt.encoding))
            .option("mode", "PERMISSIVE")
            .option("nullValue", "\u0001" if keep_empty_strings else "")
            .csv([f"{root}/{p}" for p in fmt.paths])
        )
        position = {}
        for i, n in enumerate(names):
            position.setdefault(n, i)
        cols = [F.col("_metadata.file_path").alias("_source")]
        for c in RAW_COLUMNS:
            if c == "file_id":
                continue
            value = F.col(f"_c{position[c]}") if c in position else F.lit(None).cast("string")
            if c == "municipality_code":
                value = value.try_cast("bigint")
            cols.append(value.alias(c))
        parts.append(scan.select(*cols))
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMA)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    manifest = files.select(
        "file_id", _normalised_path(F.concat(F.lit(root + "/"), F.col("path"))).alias("_key")
    )
    source = _normalised_path(F.col("_source"))
    parent = F.regexp_replace(source, "/[^/]*$", "")
    keyed = rows.withColumn("_file", source).withColumn("_dir", parent)
    by_file = manifest.withColumnRenamed("file_id", "_id_file").withColumnRenamed("_key", "_file")
    by_dir = manifest.withColumnRenamed("file_id", "_id_dir").withColumnRenamed("_key", "_dir")
    joined = keyed.join(by_file, "_file", "left").join(by_dir, "_dir", "left")
    out = joined.withColumn("file_id", F.coalesce("_id_file", "_id_dir"))
    return out.select(*RAW_COLUMNS).withColumn("municipality_code", F.col("municipality_code").cast("bigint"))
