"""Stored tables: publishing replaces atomically; reports round-trip."""


from costlane.plans.corridors import REPORT_SCHEMA, write_corridor_report
from costlane.sources.store import Workspace


def test_publish_replaces_and_ignores_unpublished_runs(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, root=scratch_dir)
    assert ws.read("t") is None
    ws.publish(spark.range(3), "t")
    # A stopped write: a run folder exists but was never published.
    run, path = ws.new_run("t")
    spark.range(100).write.parquet(path)
    assert ws.read("t").count() == 3
    ws.publish(spark.range(5), "t")
    assert ws.read("t").count() == 5


def test_corridor_report_round_trip(spark, scratch_dir):
    rows = [(1, "a", "SP", 7, 12.3456789, 1.8576, 0.25), (2, "b", "RJ", 5, 0.1 + 0.2, 1 / 3, 0.0),
            (3, "c", "MG", 5, 1.0, None, 0.2)]
    ranked = spark.createDataFrame(rows, REPORT_SCHEMA)
    back = write_corridor_report(ranked, f"{scratch_dir}/report").orderBy("rank").collect()
    assert [tuple(r) for r in back] == rows
    text = spark.read.text(f"{scratch_dir}/report").collect()
    assert text[0].value.startswith("rank,product_category_name")
