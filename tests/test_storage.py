"""Shared-folder helpers."""

from almanac.storage import fresh_folder, reliable_checkpoint, run_folder, shared_root, source_tag


def test_run_folders_are_per_application_and_source(spark):
    root = shared_root(spark)
    a = run_folder(spark, "lake", "/data/a")
    b = run_folder(spark, "lake", "/data/b/")
    assert a.startswith(root.rstrip("/")) and spark.sparkContext.applicationId in a
    assert a != b and run_folder(spark, "lake", "/data/a/") == a
    assert source_tag("/data/b") in b
    assert fresh_folder(spark, "x") != fresh_folder(spark, "x")


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    kept = reliable_checkpoint(df.where("id % 3 = 0"))
    assert kept.count() == 34
    assert sorted(r.id for r in kept.collect())[:3] == [0, 3, 6]
