"""Table readers with declared schemas and per-file schema validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from totewise import schemas
from totewise.session import stored


class SchemaMismatch(ValueError):
    """A landed file whose columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of a Parquet folder, or none while the folder does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Files whose footers are read at the same time; each read is a small Spark job.
FOOTERS_AT_ONCE = 16

CHECKED_FILES = "path string, modified_at timestamp, length long, checked_schema string"


def schema_difference(spark: SparkSession, file: str, schema: StructType) -> str | None:
    """How the columns and types of one Parquet file differ from ``schema``; None if they don't."""
    wanted = {f.name: f.dataType for f in schema.fields}
    found = {f.name: f.dataType for f in spark.read.parquet(unquote(file)).schema.fields}
    missing, extra = sorted(set(wanted) - set(found)), sorted(set(found) - set(wanted))
    wrong = sorted(n for n in wanted if n in found and found[n] != wanted[n])
    return f"{file}: missing={missing} extra={extra} wrong_type={wrong}" if missing or extra or wrong else None


def unchecked_files(spark: SparkSession, path: str, schema: StructType, ledger: str) -> DataFrame:
    """Files under ``path`` that the ledger does not hold with their present time, length and this schema.

    One Spark job lists all files; their contents are not read.
    """
    landed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
              .select("path", F.col("modificationTime").alias("modified_at"), "length", F.lit(schema.json()).alias("checked_schema")))
    return landed.join(read_if_present(spark, ledger, CHECKED_FILES), landed.columns, "left_anti")


def validate_parquet_files(spark: SparkSession, path: str, schema: StructType, ledger: str | None = None) -> None:
    """Check the columns and types of every Parquet file under ``path`` against ``schema``.

    Spark itself reads each file's footer, so the check is the same for every
    kind of storage. Raises ``SchemaMismatch``, naming all files that differ.

    With a ``ledger`` folder, files that passed are remembered there, and only new or changed files are looked at again. A landing of
    a few files is checked directly, which is faster than asking the ledger.
    """
    files, passed = spark.read.schema(schema).parquet(path).inputFiles(), None
    if ledger and len(files) > FOOTERS_AT_ONCE:
        passed = stored(unchecked_files(spark, path, schema, ledger), "unchecked-files")
        files = [r.path for r in passed.select("path").collect()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        bad = [found for found in pool.map(lambda file: schema_difference(spark, file, schema), files) if found]
    if bad:
        raise SchemaMismatch(f"{len(bad)} landed file(s) differ from the declared schema: {'; '.join(bad)}")
    if passed is not None and files:
        passed.coalesce(1).write.mode("append").parquet(ledger)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks when its files give fewer.

    A landing of a few large files (one Parquet row group each) scans in a
    few tasks. When the per-row work before the first shuffle is heavy, a
    round-robin repartition puts it on all cores; it costs a shuffle of the
    raw rows, so it is off by default. With many files it is a no-op.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(target) if partitions < target else df


def read_pick_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                   validate: bool = True, spread_scan: bool = False, ledger: str | None = None) -> DataFrame:
    """Scan the landed pick feed: line id, 17 positional text columns, file and landing time.

    Values are returned exactly as stored. The schema is declared; with
    ``validate`` every landed file is checked first, so a file with other
    columns or types fails the read instead of yielding NULL columns; a ``ledger``
    folder remembers the files that passed (see ``validate_parquet_files``). Delimited
    text landings (``fmt='csv'``) are read with a header checked against the
    declared names and fail on malformed rows.
    """
    if fmt == "parquet":
        if validate:
            validate_parquet_files(spark, path, schemas.PICK_FEED, ledger)
        df = spark.read.schema(schemas.PICK_FEED).parquet(path)
        return spread(df) if spread_scan else df
    if fmt == "csv":
        df = (spark.read.schema(schemas.PICK_FEED)
              .option("header", "true").option("enforceSchema", "false")
              .option("mode", "FAILFAST").csv(path))
        return spread(df) if spread_scan else df
    raise ValueError(f"unsupported feed format {fmt!r}")
