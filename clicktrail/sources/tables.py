"""Read and write the Parquet tables used as job inputs and outputs."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.errors import InputError
from clicktrail.session import apply_defaults, run_concurrently
from clicktrail.sources.filesystem import children, has_success_marker, mark_complete

VISITS_SCHEMA = "event_seq long, user_id long, item_id long, unix_ts long, interaction double, received_at timestamp"
REQUESTS_SCHEMA = (
    "query_id long, user_id long, requested_at timestamp, item_ids array<long>"
)

# File name prefixes of Spark's data files and committer markers.
_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._")


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a source directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return apply_defaults(spark).read.parquet(table_path(folder, name))


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path``. Raises if the path contains anything else."""
    unexpected = [
        name
        for name in children(rows.sparkSession, path)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of an earlier output"
        )
    return rows.write.mode("overwrite").option("path", path)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the written table."""
    spark = apply_defaults(rows.sparkSession)
    overwrite_writer(rows, path).save(
        format="parquet", partitionBy=partition_by, **options
    )
    mark_complete(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each under its name, and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        functools.partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``. Raises if the write is incomplete."""
    if not has_success_marker(spark, path):
        raise InputError(f"there is no completely written table at {path}")
    return spark.read.parquet(path)


def read_stored_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    """Read tables written by ``write_tables``. They are opened concurrently, as each runs a schema inference job."""
    return run_concurrently(
        spark,
        *(functools.partial(read_stored, spark, f"{folder}/{name}") for name in names),
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or coefficients whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
