"""Streaming load: raw table files are appended to stored tables as they land,
each file exactly once, across restarts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from costlane.schemas import RAW_TABLES
from costlane.session import configure
from costlane.streaming.common import landing_path, raw_stream, read_batches, stream_workspace, write_batch


def start_ingest(spark: SparkSession, landing_dir: str, name: str, root: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream of one table; it stops once the files present
    are loaded.

    The file source records which files each batch took in the checkpoint;
    each batch lands as a committed attempt under its own batch id, and a
    replayed batch's newer attempt supersedes the earlier one.
    """
    table_path = f"{root}/tables/{name}"

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return (raw_stream(spark, landing_dir, name, max_files_per_trigger)
            .writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start())


def stored_tables(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    out = {}
    for name in tables:
        df = read_batches(spark, f"{root}/tables/{name}")
        if df is not None:
            out[name] = df.drop("batch")
    return out


def streaming_raw_ingest(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every raw table's arriving files into stored tables and report
    the stored row counts (table_name, n_rows)."""
    configure(spark)
    root = stream_workspace(spark, data_dir).table_dir("ingest")
    running = []
    for name in RAW_TABLES:
        try:
            files = spark.read.format("binaryFile").load(landing_path(data_dir, name))
            present = files.select("path").limit(1).count() > 0
        except AnalysisException:
            present = False
        if not present:
            print(f"raw table {name}: no files under {data_dir}, skipped")
            continue
        running.append(start_ingest(spark, data_dir, name, root, max_files_per_trigger))
    # The per-table streams are independent and run side by side.
    for query in running:
        query.awaitTermination()
    stored = stored_tables(spark, root)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
          .select(F.lit(n).alias("table_name"), "n_rows") for n, df in stored.items()],
        spark.createDataFrame([], "table_name string, n_rows bigint"))
