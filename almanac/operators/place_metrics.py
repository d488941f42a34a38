"""Metrics over the current panel: one row per municipality code and year.

Per-place windows are partitioned by code (a place has at most a dozen
years); national and state aggregates are small per-year tables that Spark
broadcasts back once their size is measured.  Fixed registers (states,
deflators) are broadcast explicitly: their size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.panel import with_state
from almanac.storage import materialize, small_side

SECTORS = ["agro", "industry", "services", "public_admin"]
COMPONENTS = [*SECTORS, "taxes"]


def _by_place() -> Window:
    return Window.partitionBy("municipality_code").orderBy("year")


def _stack(pairs: list[tuple[str, str]], name: str, value: str) -> F.Column:
    """Unpivot (label, column) pairs into rows of (name, value)."""
    return F.explode(
        F.array(*[F.struct(F.lit(k).alias(name), F.col(c).alias(value)) for k, c in pairs])
    )


def sector_mix(panel: DataFrame, *more: F.Column) -> DataFrame:
    """Each producing sector's share of the place's value added; all shares
    NULL when a sector is NULL or negative or the total is zero.  ``more``
    columns of the panel are added at the end."""
    cols = [F.col(f"{s}_value") for s in SECTORS]
    va = cols[0] + cols[1] + cols[2] + cols[3]
    valid = F.lit(True)
    for c in cols:
        valid = valid & c.isNotNull() & (c >= 0)
    valid = valid & (va != 0)
    return panel.select(
        "municipality_code",
        "year",
        va.alias("va_total"),
        *[F.when(valid, F.col(f"{s}_value") / va).alias(f"{s}_share") for s in SECTORS],
        *more,
    )


def calendar_yoy(panel: DataFrame) -> DataFrame:
    """GDP growth against exactly the previous calendar year of the place."""
    w = _by_place()
    lagged = panel.select(
        "municipality_code",
        "year",
        F.col("gdp_value").alias("gdp"),
        F.lag("year").over(w).alias("_prev_year"),
        F.lag("gdp_value").over(w).alias("prev_gdp"),
    )
    return lagged.where(
        (F.col("_prev_year") == F.col("year") - 1)
        & F.col("gdp").isNotNull()
        & F.col("prev_gdp").isNotNull()
    ).select(
        "municipality_code",
        "year",
        "gdp",
        "prev_gdp",
        (F.try_divide(F.col("gdp") - F.col("prev_gdp"), F.col("prev_gdp")) * 100).alias(
            "growth_pct"
        ),
    )


def state_year_totals(panel: DataFrame, states: DataFrame) -> DataFrame:
    return (
        with_state(panel, states)
        .groupBy("state_code", "year")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.sum("gdp_value").alias("gdp_total"),
            F.sum("agro_value").alias("agro_total"),
        )
    )


def region_rollup(panel: DataFrame, states: DataFrame) -> DataFrame:
    """GDP per year at nation, region and state level.  One pass over the
    panel builds per-(year, region, state) partials; the three levels are
    re-aggregations of that small table (its exchange is reused)."""
    base = materialize(
        with_state(panel, states)
        .groupBy("year", "region_code", "state_code")
        .agg(F.count(F.lit(1)).alias("places"), F.sum("gdp_value").alias("gdp_total"))
    )
    nation = base.groupBy("year").agg(
        F.lit("nation").alias("level"),
        F.lit(None).cast("int").alias("region_code"),
        F.lit(None).cast("int").alias("state_code"),
        F.sum("places").alias("places"),
        F.sum("gdp_total").alias("gdp_total"),
    )
    matched = base.where(F.col("state_code").isNotNull())
    region = matched.groupBy("year", "region_code").agg(
        F.lit("region").alias("level"),
        F.lit(None).cast("int").alias("state_code"),
        F.sum("places").alias("places"),
        F.sum("gdp_total").alias("gdp_total"),
    )
    state = matched.select(F.lit("state").alias("level"), "*")
    cols = ["level", "region_code", "state_code", "year", "places", "gdp_total"]
    return (
        nation.select(*cols)
        .unionByName(region.select(*cols))
        .unionByName(state.select(*cols))
        .withColumn("places", F.col("places").cast("long"))
    )


def state_leader(panel: DataFrame, states: DataFrame) -> DataFrame:
    """The place with the largest GDP per state and year (ties by smaller
    code) and its share of the state total.  An aggregate, not a window, so a
    state holding a large share of all rows is merged from per-task partials."""
    rows = with_state(panel, states).where(F.col("gdp_value").isNotNull())
    best = F.max(F.struct(F.col("gdp_value").alias("g"), (-F.col("municipality_code")).alias("c")))
    agg = rows.groupBy("state_code", "year").agg(best.alias("_best"), F.sum("gdp_value").alias("_t"))
    return agg.select(
        "state_code",
        "year",
        (-F.col("_best.c")).alias("municipality_code"),
        F.col("_best.g").alias("gdp"),
        F.try_divide(F.col("_best.g"), F.col("_t")).alias("share"),
    )


def _national_gdp(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year").agg(F.sum("gdp_value").alias("_national"))


def growth_contribution(panel: DataFrame) -> DataFrame:
    """Percentage points each place adds to national GDP growth y-1 -> y."""
    panel = materialize(panel.select("municipality_code", "year", "gdp_value"))
    w = _by_place()
    pairs = panel.select(
        "municipality_code",
        "year",
        "gdp_value",
        F.lag("year").over(w).alias("_py"),
        F.lag("gdp_value").over(w).alias("_pg"),
    ).where(
        (F.col("_py") == F.col("year") - 1)
        & F.col("gdp_value").isNotNull()
        & F.col("_pg").isNotNull()
    )
    national = _national_gdp(panel).withColumnRenamed("year", "_py")
    joined = pairs.join(small_side(national), "_py", "left")
    return joined.select(
        "municipality_code",
        "year",
        (
            F.try_divide(F.col("gdp_value") - F.col("_pg"), F.col("_national")) * 100
        ).alias("contribution_pp"),
    )


def sector_growth_decomposition(panel: DataFrame) -> DataFrame:
    """Contribution of each component to national GDP growth per year, in
    percentage points of the previous year's GDP."""
    sums = materialize(
        panel.groupBy("year").agg(
            *[F.sum(f"{c}_value").alias(c) for c in COMPONENTS], F.sum("gdp_value").alias("_t")
        )
    )
    prev = sums.select(
        (F.col("year") + 1).alias("year"),
        *[F.col(c).alias(f"_p_{c}") for c in COMPONENTS],
        F.col("_t").alias("_pt"),
    )
    both = sums.join(prev, "year")
    contrib = both.select(
        "year",
        *[
            (F.try_divide(F.col(c) - F.col(f"_p_{c}"), F.col("_pt")) * 100).alias(c)
            for c in COMPONENTS
        ],
    )
    return contrib.select(
        "year", _stack([(c, c) for c in COMPONENTS], "component", "contribution_pp").alias("_s")
    ).select("year", "_s.component", "_s.contribution_pp")


def location_quotient(panel: DataFrame) -> DataFrame:
    """Local sector share over national sector share, per place, year, sector."""
    cols = [F.col(f"{s}_value") for s in SECTORS]
    valid = F.lit(True)
    for c in cols:
        valid = valid & c.isNotNull() & (c >= 0)
    rows = materialize(
        panel.where(valid).select(
            "municipality_code",
            "year",
            *[F.col(f"{s}_value").alias(s) for s in SECTORS],
            (cols[0] + cols[1] + cols[2] + cols[3]).alias("_tot"),
        )
    )
    national = rows.groupBy("year").agg(
        *[F.sum(s).alias(f"_n_{s}") for s in SECTORS], F.sum("_tot").alias("_n_tot")
    )
    joined = rows.join(small_side(national), "year")
    lq = {
        s: F.try_divide(
            F.try_divide(F.col(s), F.col("_tot")), F.try_divide(F.col(f"_n_{s}"), F.col("_n_tot"))
        )
        for s in SECTORS
    }
    wide = joined.select("municipality_code", "year", *[lq[s].alias(s) for s in SECTORS])
    return wide.select(
        "municipality_code", "year", _stack([(s, s) for s in SECTORS], "sector", "lq").alias("_s")
    ).select("municipality_code", "year", "_s.sector", "_s.lq")


def _rate(end_: F.Column, base: F.Column) -> F.Column:
    """Growth rate end / base - 1; NULL on a zero base."""
    return F.when(base != 0, end_ / base - 1)


def shift_share(panel: DataFrame, states: DataFrame, start: int = 2010, end: int = 2021) -> DataFrame:
    """Shift-share split of each state's sector change from ``start`` to
    ``end`` into national, sector-mix and competitive parts, which add up to
    the change.  A sector that a state starts from nothing is competitive as a
    whole."""
    matched = with_state(panel, states).where(
        F.col("state_code").isNotNull() & F.col("year").isin(start, end)
    )
    long = matched.select(
        "state_code", "year", _stack([(s, f"{s}_value") for s in SECTORS], "sector", "v").alias("_s")
    ).select("state_code", "year", "_s.sector", "_s.v")
    long = long.where(F.col("v").isNotNull() & (F.col("v") >= 0))
    e = long.groupBy("state_code", "sector").agg(
        F.coalesce(F.sum(F.when(F.col("year") == start, F.col("v"))), F.lit(0.0)).alias("base_value"),
        F.coalesce(F.sum(F.when(F.col("year") == end, F.col("v"))), F.lit(0.0)).alias("end_value"),
    )
    e = materialize(e)
    by_sector = e.groupBy("sector").agg(
        F.sum("base_value").alias("_sb"), F.sum("end_value").alias("_se")
    )
    # Four sector rows: the national totals are a window over that tiny table.
    everything = Window.partitionBy(F.lit(0))
    by_sector = by_sector.withColumn("_tb", F.sum("_sb").over(everything)).withColumn(
        "_te", F.sum("_se").over(everything)
    )
    joined = (
        e.join(F.broadcast(by_sector), "sector")
        .withColumn("_g", _rate(F.col("_te"), F.col("_tb")))
        .withColumn("_gi", _rate(F.col("_se"), F.col("_sb")))
        .withColumn("_gsi", _rate(F.col("end_value"), F.col("base_value")))
    )
    b = F.col("base_value")
    new = b == 0
    return joined.select(
        "state_code",
        "sector",
        "base_value",
        "end_value",
        F.when(new, 0.0).otherwise(b * F.col("_g")).alias("national"),
        F.when(new, 0.0).otherwise(b * (F.col("_gi") - F.col("_g"))).alias("mix"),
        F.when(new, F.col("end_value")).otherwise(b * (F.col("_gsi") - F.col("_gi"))).alias("competitive"),
    )


def dense_panel(places: DataFrame, panel: DataFrame, first: int = 2010, last: int = 2021) -> DataFrame:
    """Every place of the register in every year ``first``..``last``, with
    reported GDP where the panel has it.  The grid is generated per place
    (no cross join) and left-joined to the panel on (code, year)."""
    grid = places.select(
        "municipality_code",
        "created_year",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"),
    )
    reported = panel.select("municipality_code", "year", "gdp_value", F.lit(True).alias("_r"))
    joined = grid.join(reported, ["municipality_code", "year"], "left")
    return joined.select(
        "municipality_code",
        "year",
        F.col("gdp_value").alias("gdp"),
        F.coalesce(F.col("_r"), F.lit(False)).alias("reported"),
        (F.col("created_year").isNull() | (F.col("year") >= F.col("created_year"))).alias(
            "exists"
        ),
    )


def panel_gaps(places: DataFrame, panel: DataFrame, first: int = 2010, last: int = 2021) -> DataFrame:
    """Place-years the register expects (from creation or ``first`` to
    ``last``) that no current panel row reports."""
    start = F.greatest(F.lit(first), F.coalesce(F.col("created_year"), F.lit(first)))
    expected = places.where(start <= last).select(
        "municipality_code", F.explode(F.sequence(start, F.lit(last))).alias("year")
    )
    return expected.join(
        panel.select("municipality_code", "year"), ["municipality_code", "year"], "left_anti"
    )


def gap_interpolation(panel: DataFrame) -> DataFrame:
    """Linear interpolation of GDP for years missing inside each place's
    reported span; reported years pass through with imputed = false."""
    rows = panel.where(F.col("gdp_value").isNotNull()).select(
        "municipality_code", "year", F.col("gdp_value").alias("gdp")
    )
    w = _by_place()
    nxt = rows.withColumn("_ny", F.lead("year").over(w)).withColumn("_ng", F.lead("gdp").over(w))
    own = F.array(
        F.struct(F.col("year").alias("year"), F.col("gdp").alias("gdp"), F.lit(False).alias("imputed"))
    )
    gap = F.col("_ny") - F.col("year")
    between = F.when(gap > 1, F.sequence(F.col("year") + 1, F.col("_ny") - 1))
    fill = F.transform(
        F.coalesce(between, F.array().cast("array<int>")),
        lambda k: F.struct(
            k.alias("year"),
            (F.col("gdp") + (F.col("_ng") - F.col("gdp")) * (k - F.col("year")) / gap).alias("gdp"),
            F.lit(True).alias("imputed"),
        ),
    )
    out = nxt.select("municipality_code", F.explode(F.concat(own, fill)).alias("_r"))
    return out.select("municipality_code", "_r.year", "_r.gdp", "_r.imputed")


def population_latest(population: DataFrame) -> DataFrame:
    """Current estimate per (code, year): largest vintage, then latest
    publication.  A suppressed (NULL) latest estimate stays NULL."""
    w = Window.partitionBy("municipality_code", "year").orderBy(
        F.col("vintage").desc(), F.col("published_at").desc()
    )
    return (
        population.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("municipality_code", "year", "population", "vintage", "published_at")
    )


def per_capita(panel: DataFrame, population_now: DataFrame) -> DataFrame:
    """GDP per inhabitant; figures are in thousands of currency units."""
    pop = population_now.select("municipality_code", "year", "population")
    joined = panel.select("municipality_code", "year", F.col("gdp_value").alias("gdp")).join(
        pop, ["municipality_code", "year"], "left"
    )
    return joined.select(
        "municipality_code",
        "year",
        "gdp",
        "population",
        F.try_divide(F.col("gdp") * 1000, F.col("population").cast("double")).alias(
            "gdp_per_capita"
        ),
    )


def real_growth(panel: DataFrame, deflators: DataFrame) -> DataFrame:
    """GDP at constant prices (deflator base year = 100) and real growth
    against the previous calendar year."""
    index = F.broadcast(deflators.select("year", "price_index"))
    rows = panel.select("municipality_code", "year", F.col("gdp_value").alias("gdp")).join(
        index, "year", "left"
    )
    rows = rows.withColumn("gdp_real", F.try_divide(F.col("gdp") * 100, F.col("price_index")))
    w = _by_place()
    rows = rows.withColumn("_py", F.lag("year").over(w)).withColumn("_pr", F.lag("gdp_real").over(w))
    has_prev = (F.col("_py") == F.col("year") - 1) & F.col("_pr").isNotNull() & (F.col("_pr") != 0)
    return rows.select(
        "municipality_code",
        "year",
        "gdp",
        "gdp_real",
        F.when(has_prev, (F.col("gdp_real") - F.col("_pr")) / F.col("_pr") * 100).alias(
            "real_growth_pct"
        ),
    )


def stratified_sample(panel: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each panel row independently with probability ``fraction``.

    The draw is a hash of the row key and ``seed``, so it is the same on every
    evaluation and after lost tasks are recomputed, and independent within
    every state stratum."""
    scale = 1_000_000_000
    draw = F.pmod(F.xxhash64("municipality_code", "year", F.lit(seed)), F.lit(scale))
    return panel.where(draw < int(round(fraction * scale))).select(
        "municipality_code", "year", "state", "gdp_value"
    )


def silver_by_code(panel: DataFrame) -> DataFrame:
    """Agriculture value per municipality code and year from the current
    panel, with the cleaned written name.  Keyed by code, so places sharing
    a name stay apart; rows whose value is NULL or negative are dropped."""
    from almanac.functions import clean_name

    return panel.where(F.col("agro_value") >= 0).select(
        "municipality_code", "year", clean_name("municipality_name").alias("entity"),
        F.col("agro_value").alias("value"),
    )


def revision_impact(first_release: DataFrame, panel: DataFrame) -> DataFrame:
    """How later deliveries moved each year's GDP: per year, the place-years
    reported, how many have a current GDP different from their first
    release, both totals and the revision in percent of the first release.

    ``first_release`` holds each place-year's earliest delivered row (see
    :func:`first_releases`); ``panel`` its current row."""
    first = first_release.select("municipality_code", "year", F.col("gdp_value").alias("_first"))
    current = panel.select("municipality_code", "year", F.col("gdp_value").alias("_current"))
    per_key = first.join(current, ["municipality_code", "year"])
    changed = ~F.col("_first").eqNullSafe(F.col("_current"))
    agg = per_key.groupBy("year").agg(
        F.count(F.lit(1)).alias("place_years"),
        F.count_if(changed).alias("revised"),
        F.sum("_first").alias("first_total"),
        F.sum("_current").alias("current_total"),
    )
    return agg.withColumn(
        "revision_pct",
        F.try_divide(F.col("current_total") - F.col("first_total"), F.col("first_total")) * 100,
    )


def first_releases(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The earliest delivered row of each place-year (a file missing from
    the manifest counts as earliest), GDP read as a double; ties broken as in
    the current panel."""
    from almanac.functions import read_figure
    from almanac.operators.panel import deciding_columns, keyed_rows, row_order, with_arrival

    rows = with_arrival(keyed_rows(raw.select("file_id", "year", "municipality_code", *deciding_columns(["gdp_value"]))), files)
    earliest = Window.partitionBy("municipality_code", "year").orderBy(
        F.col("arrived_at").asc_nulls_first(),
        F.col("file_id").asc(),
        *row_order(["gdp_value"]),
    )
    return (
        rows.withColumn("_rn", F.row_number().over(earliest))
        .where(F.col("_rn") == 1)
        .select("municipality_code", "year", read_figure("gdp_value").alias("gdp_value"))
    )


def state_year_growth(totals: DataFrame) -> DataFrame:
    """GDP growth of each state against exactly the previous calendar year,
    from the state totals (a few dozen years per state)."""
    w = Window.partitionBy("state_code").orderBy("year")
    lagged = totals.select(
        "state_code",
        "year",
        F.col("gdp_total").alias("gdp"),
        F.lag("year").over(w).alias("_py"),
        F.lag("gdp_total").over(w).alias("prev_gdp"),
    )
    return lagged.where((F.col("_py") == F.col("year") - 1) & F.col("gdp").isNotNull() & F.col("prev_gdp").isNotNull()).select(
        "state_code",
        "year",
        "gdp",
        "prev_gdp",
        (F.try_divide(F.col("gdp") - F.col("prev_gdp"), F.col("prev_gdp")) * 100).alias("growth_pct"),
    )
