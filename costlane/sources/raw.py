"""Reading the raw marketplace exports by column name with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.utils import AnalysisException

from costlane.schemas import RAW_SCHEMAS


def raw_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where the export of table ``name`` lands under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to declared types.

    A declared column missing from the export comes back as NULL; extra
    columns are dropped. Text is never trimmed or re-cased.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table, conformed to its declared schema.

    ``fmt='csv'`` reads headered CSV with quoted, multi-line fields (review
    text carries line breaks) as text, then casts by column name.
    """
    schema = RAW_SCHEMAS[name]
    path = raw_path(data_dir, name, fmt)
    if fmt == "csv":
        # Files with line breaks in their text can't be split between tasks.
        df = (spark.read.option("header", True).option("multiLine", name == "order_reviews")
              .option("escape", '"').option("inferSchema", False).csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    return conform(df, schema)


def read_raw_if_present(spark: SparkSession, data_dir: str, name: str,
                        fmt: str = "parquet") -> DataFrame | None:
    """Like ``read_raw`` but None when the export is missing."""
    try:
        df = read_raw(spark, data_dir, name, fmt)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def input_fingerprint(spark: SparkSession, data_dir: str, names, fmt: str = "parquet") -> str:
    """A digest of the input files' paths, sizes and modification times.

    Uses the binary-file source with its content column pruned, so only the
    file listing is read.
    """
    import hashlib
    files = spark.createDataFrame([], "path string, length long, modificationTime timestamp")
    for name in names:
        try:
            files = files.unionByName(
                spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(raw_path(data_dir, name, fmt)).select("path", "length", "modificationTime"))
        except AnalysisException:  # this table is missing
            continue
    file = F.struct("path", "length", "modificationTime")
    summary = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64(file)),
                        F.bit_xor(F.xxhash64(file, F.lit(1)))).first()
    return hashlib.sha1(repr(tuple(summary)).encode()).hexdigest()[:16]
