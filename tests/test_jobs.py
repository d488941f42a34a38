"""Jobs that write: reruns replace, order holds, failures stop the chain."""

import pytest
from almanac.plans import quality_reports, register_reports
from almanac.sources import read_raw


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_reject_reasons_complement_kept_rows(spark, small_dir):
    rejected = quality_reports.reject_reasons(spark, small_dir)
    raw = read_raw(spark, small_dir)
    from almanac.operators.silver import cleaned_rows, kept_by_value

    kept = kept_by_value(cleaned_rows(raw)).count()
    assert kept + rejected.count() == raw.count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "value_null", "value_unreadable", "value_negative"
    }


def test_register_history_rerun_replaces(spark, small_dir):
    assert rows(register_reports.register_history(spark, small_dir)) == rows(
        register_reports.register_history(spark, small_dir)
    )
