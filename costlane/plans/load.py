"""Load jobs: land the raw exports as stored tables and audit row counts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.operators import validation
from costlane.plans.context import Sources
from costlane.plans.fact_sql import CLEAN_ORDERS_SQL, PRIMARY_PAYMENT_SQL, ZIP_CENTROIDS_SQL
from costlane.schemas import RAW_TABLES
from costlane.sources.raw import read_raw_if_present


def _count(df: DataFrame, **labels) -> DataFrame:
    cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(*cols, "n_rows")


def store_raw_tables(src: Sources, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Read each export by column name with its declared types and store it
    unchanged (repeats, NULLs and raw text kept), replacing the stored copy.
    A missing export is reported and skipped."""
    def land(name):
        df = read_raw_if_present(src.spark, src.data_dir, name, src.fmt)
        if df is None:
            print(f"raw table {name}: no input under {src.data_dir}, skipped")
            return name, None
        src.workspace.publish(df, f"raw_{name}")
        return name, src.workspace.read(f"raw_{name}")

    # The tables are independent, so their write jobs are submitted together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        landed = list(pool.map(land, tables))
    return {name: df for name, df in landed if df is not None}


def load_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the eight raw tables and report each one's stored row count.
    ``fmt='csv'`` reads headered CSV exports (quoted, multi-line text)."""
    stored = store_raw_tables(Sources(spark, data_dir, fmt))
    return reduce(DataFrame.unionByName, [_count(df, table_name=n) for n, df in stored.items()],
                  spark.createDataFrame([], "table_name string, n_rows bigint"))


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored raw tables and of the four derived relations."""
    src = Sources(spark, data_dir)
    stored = {}
    for name in RAW_TABLES:
        df = src.workspace.read(f"raw_{name}")
        if df is None:
            stored = store_raw_tables(src)
            break
        stored[name] = df
    parts = [_count(df, name=n, kind="table") for n, df in stored.items()]
    parts += [_count(src.clean_orders(), name="clean_orders", kind="view"),
              _count(src.primary_payment(), name="primary_payment", kind="view"),
              _count(src.zip_centroids(), name="zip_centroids", kind="view"),
              _count(src.master(), name="build_master_table", kind="view")]
    return reduce(DataFrame.unionByName, parts)


# Statements of the same results in DuckDB SQL, for tests. ---------------
LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS n_rows FROM {n}" for n in RAW_TABLES)

CATALOG_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS name, 'table' AS kind, count(*)::BIGINT AS n_rows FROM {n}" for n in RAW_TABLES]
    + [f"SELECT '{n}' AS name, 'view' AS kind, count(*)::BIGINT AS n_rows FROM ({sql}) v"
       for n, sql in (("clean_orders", CLEAN_ORDERS_SQL), ("primary_payment", PRIMARY_PAYMENT_SQL),
                      ("zip_centroids", ZIP_CENTROIDS_SQL), ("build_master_table", "SELECT * FROM master_table"))])


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each check, and keep them in the stored table ``quarantine``."""
    src = Sources(spark, data_dir)
    src.workspace.publish(validation.quarantine(src.raw), "quarantine")
    return validation.check_counts(src.raw, src.workspace.read("quarantine"))
