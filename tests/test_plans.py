"""Physical plans: pruned scans, pushed filters, group limits, no Python
evaluation in the SQL hot path, no single-task windows over years."""

import contextlib
import io

from almanac.operators.silver import to_silver
from almanac.plans import panel_reports, silver_reports
from almanac.sources import read_raw


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_silver_scan_reads_three_columns(spark, small_dir):
    text = plan(to_silver(read_raw(spark, small_dir)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<year:string,municipality_name:string,agro_value:string>" in scan
    assert "PushedFilters: [IsNotNull(agro_value)]" in scan


def test_silver_aggregates_partially(spark, small_dir):
    text = plan(to_silver(read_raw(spark, small_dir)))
    assert "partial_sum" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_top_entities_limits_before_shuffle(spark, small_dir):
    df = silver_reports.top_entities_per_year(spark, small_dir)
    df.collect()
    text = plan(df)
    assert text.count("WindowGroupLimit") >= 2 or "Partial" in text


def test_panel_scan_prunes_and_codegen(spark, small_dir):
    df = panel_reports.sector_mix(spark, small_dir)
    df.collect()
    text = plan(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "accounts_raw" in line][0]
    assert "top_activity" not in scan and "municipality_name" not in scan
    assert "WholeStageCodegen" in text or "*(" in text


def test_year_ranking_is_not_a_single_task_window(spark, small_dir):
    """The only window partitioned by year alone runs over the per-slice
    totals (ordered by slice), never over the entities of a year."""
    import re

    df = silver_reports.rank_changes(spark, small_dir)
    df.collect()
    text = re.sub(r"#\d+L?", "", plan(df))
    specs = re.findall(r"Window \[.*\], \[([^\]]*)\], \[([^\]]*)\]", text)
    assert specs
    assert ("_slice, year" in [p for p, _ in specs])
    for partition, order in specs:
        if partition == "year":
            assert order.startswith("_slice"), (partition, order)
