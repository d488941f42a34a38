"""The municipality register over time and entity resolution against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import clean_name, fold_name
from almanac.operators.components import connected_components
from almanac.storage import materialize, reliable_checkpoint, small_side

FIRST_YEAR = 2010
LAST_YEAR = 2021


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change per (place, type, effective year): the latest recorded,
    ties by larger change_id.  Repeated records collapse into it."""
    w = Window.partitionBy("municipality_code", "change_type", "effective_year").orderBy(
        F.col("recorded_at").desc(), F.col("change_id").desc()
    )
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def register_history(places: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of each place's name and state.

    An interval starts at 2010 (or the creation year) or at a change's
    effective year and ends at the next change (exclusive); the current one
    has a NULL valid_to.  A change effective at or before the start applies
    from the start.  Windows are per place, a handful of rows each."""
    start = places.select(
        "municipality_code",
        F.coalesce("created_year", F.lit(FIRST_YEAR)).alias("_start"),
        "official_name",
        "state_code",
    )
    picked = latest_changes(changes).join(start.select("municipality_code", "_start"), "municipality_code")
    change_events = picked.select(
        "municipality_code",
        F.greatest("effective_year", "_start").alias("year"),
        F.when(F.col("change_type") == "rename", F.col("new_name")).alias("_name"),
        F.when(F.col("change_type") == "state_transfer", F.col("new_state_code")).alias("_state"),
        F.lit(1).alias("_prio"),
        F.col("effective_year").alias("_eff"),
    )
    init_events = start.select(
        "municipality_code",
        F.col("_start").alias("year"),
        F.col("official_name").alias("_name"),
        F.col("state_code").alias("_state"),
        F.lit(0).alias("_prio"),
        F.lit(None).cast("int").alias("_eff"),
    )
    events = init_events.unionByName(change_events)
    # Within one year a change overrides the initial value, later effective
    # years (clamped to the start) override earlier ones.
    order_key = F.struct(F.col("_prio"), F.coalesce("_eff", F.lit(-1)))
    per_year = events.groupBy("municipality_code", "year").agg(
        F.max_by("_name", F.when(F.col("_name").isNotNull(), order_key)).alias("_name"),
        F.max_by("_state", F.when(F.col("_state").isNotNull(), order_key)).alias("_state"),
    )
    w = Window.partitionBy("municipality_code").orderBy("year")
    filled = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "municipality_code",
        F.col("year").alias("valid_from"),
        F.lead("year").over(w).alias("valid_to"),
        F.last("_name", ignorenulls=True).over(filled).alias("name"),
        F.last("_state", ignorenulls=True).over(filled).cast("int").alias("state_code"),
    )


def names_by_year(history: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(code, year, name, state_code) for each year ``first``..``last`` in
    which an interval is valid."""
    lo = F.greatest("valid_from", F.lit(first))
    hi = F.least(F.coalesce(F.col("valid_to") - 1, F.lit(last)), F.lit(last))
    return history.where(lo <= hi).select(
        "municipality_code",
        F.explode(F.sequence(lo, hi)).alias("year"),
        "name",
        "state_code",
    )


def valid_name(rows: DataFrame, history: DataFrame, year: str = "year") -> DataFrame:
    """Attach the register name valid in each row's year (NULL when the
    code is unknown or no interval covers the year).  An equi-join on code
    followed by the interval test: a place has only a few intervals."""
    h = history.select(
        F.col("municipality_code").alias("_h_code"),
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
        F.col("name").alias("register_name"),
    )
    cond = (
        (rows["municipality_code"] == h["_h_code"])
        & (h["_h_from"] <= rows[year])
        & (h["_h_to"].isNull() | (rows[year] < h["_h_to"]))
    )
    return rows.join(h, cond, "left").drop("_h_code", "_h_from", "_h_to")


def name_as_of_year(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Written name against the register name valid that year; equal after
    trimming all outer whitespace, case folding and NFC composition.

    Places are written in the same few ways year after year, so only distinct
    pairs of different spellings are folded."""
    rows = panel.select("municipality_code", "year", F.col("municipality_name").alias("written_name"))
    joined = materialize(valid_name(rows, history))
    names = ["written_name", "register_name"]
    differing = joined.where(F.col("written_name") != F.col("register_name")).select(*names).distinct()
    alike = small_side(differing.where(fold_name("written_name") == fold_name("register_name")).withColumn("_alike", F.lit(True)))
    joined = joined.join(alike, names, "left")
    same = F.coalesce(F.col("_alike"), F.col("written_name") == F.col("register_name"), F.lit(False))
    return joined.select("municipality_code", "year", "written_name", "register_name", same.alias("matches"))


def homonyms(history: DataFrame) -> DataFrame:
    """Register names (cleaned) held by two or more places in a year."""
    by_year = names_by_year(history).withColumn("name", clean_name("name"))
    return (
        by_year.groupBy("name", "year")
        .agg(
            F.count(F.lit(1)).alias("codes"),
            F.count_distinct("state_code").alias("states"),
        )
        .where(F.col("codes") >= 2)
    )


def name_to_code(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Register codes whose valid name (cleaned) equals each silver entity
    in its year; 'unique', 'ambiguous' or 'none'."""
    keys = silver.where(F.col("entity").isNotNull() & F.col("year").isNotNull()).select("entity", "year")
    reg = history.select(
        clean_name("name").alias("_name"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("municipality_code").alias("_code"),
    )
    cond = (
        (keys["entity"] == reg["_name"])
        & (reg["_from"] <= keys["year"])
        & (reg["_to"].isNull() | (keys["year"] < reg["_to"]))
    )
    joined = keys.join(reg, cond, "left")
    grouped = joined.groupBy("entity", "year").agg(F.array_sort(F.collect_set("_code")).alias("codes"))
    n = F.size("codes")
    match = F.when(n == 1, "unique").when(n > 1, "ambiguous").otherwise("none")
    return grouped.select("entity", "year", "codes", match.alias("match"))


def code_name_components(raw: DataFrame) -> DataFrame:
    """Connected components of the code-name graph of raw rows: two codes are
    linked when rows carry the same cleaned name for both.

    Every code is linked to the smallest code of each of its names, so a name
    shared by many codes costs one link per code.
    """
    edges = reliable_checkpoint(
        raw.where(F.col("municipality_code").isNotNull() & F.col("municipality_name").isNotNull())
        .select("municipality_code", clean_name("municipality_name").alias("name"))
        .distinct()
    )
    smallest = edges.groupBy("name").agg(F.min("municipality_code").alias("first_code"))
    links = edges.join(smallest, "name").select("municipality_code", "first_code")
    found = connected_components(links, "municipality_code", "first_code")
    labels = reliable_checkpoint(
        edges.select("municipality_code").distinct()
        .join(found.withColumnRenamed("node", "municipality_code"), "municipality_code", "left")
        .select("municipality_code", F.coalesce("component", "municipality_code").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_codes"))
    names = edges.join(labels, "municipality_code").groupBy("component_id").agg(
        F.count_distinct("name").alias("n_names")
    )
    return (
        labels.join(sizes, "component_id")
        .join(names, "component_id")
        .select("municipality_code", "component_id", "n_codes", "n_names")
    )
