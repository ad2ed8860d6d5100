"""Build one typed table per datasource from CSV files whose schemas drift over time."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import (
    safe_folder_name,
    is_well_formed_key,
    extract_datasource,
)
from landfall.operators.rejects import accepted, filter_rejected
from landfall.plans.csv_files import read_csv_records
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.workspace import staging_folder
from landfall.schemas import DOUBLE, LONG, STRING, schema
from landfall.sources.tables import empty_dataframe
from landfall.storage.versioned import save_table

# Types ordered from narrowest to widest. A pattern must match the entire field.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}[.,][0-9]+",
    "string": r"(?s).+",
}

_CONCURRENT_WRITES = 8

# Sum as decimals so that totals do not depend on row order.
_DECIMAL_TYPE = "decimal(38, 10)"

_SUMMARY_SCHEMA = schema(
    datasource=STRING,
    column_name=STRING,
    data_type=STRING,
    n_rows=LONG,
    n_values=LONG,
    total=DOUBLE,
)


@dataclass(frozen=True)
class _TableSpec:
    """The output folder and column types of a datasource's table."""

    datasource: str
    folder: str
    types: dict[str, str]

    def origin_column(self) -> str:
        """Return a name for the lineage column that does not collide with any CSV column."""
        name = "_origin"
        while name in self.types:
            name = f"_{name}"
        return name


def datasource_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each datasource's CSV records to ``tables/<datasource>`` with an inferred schema.

    Columns are matched by lowercased header name, and empty or missing fields become null. A
    column is ``bigint`` if all its values are integers, ``double`` if they are decimals with a
    point or comma separator, and ``string`` otherwise. ``_origin`` holds each row's object key and
    record number.

    Ragged records are quarantined, as are files with a malformed key, binary content, fewer than
    two columns, or an empty or duplicate column name. Each run overwrites the tables. Returns
    per-column statistics from the written tables: row count, non-null count and, if numeric, sum.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    quarantine = get_quarantine(spark, output_dir)
    validated = _validate_records(read_csv_records(spark, data_dir, quarantine))
    with staging_folder(spark) as staging_dir, ThreadPoolExecutor(
        _CONCURRENT_WRITES
    ) as pool:
        # Parse the files once and stage the records so each table reads only its own partition.
        validated.write.partitionBy("reason", "folder").parquet(
            f"{staging_dir}/records"
        )
        staged = spark.read.schema(validated.schema).parquet(f"{staging_dir}/records")
        quarantine.add(
            "records", filter_rejected(staged).drop("names", "datasource", "folder")
        )

        def write_table(spec: _TableSpec) -> DataFrame:
            records = accepted(staged).where(F.col("folder") == spec.folder)
            return _unpivot_table(
                save_table(
                    _cast_records(records, spec), f"{output_dir}/tables/{spec.folder}"
                ),
                spec,
            )

        tables = list(pool.map(write_table, _infer_table_specs(accepted(staged))))
    if not tables:
        return empty_dataframe(spark, _SUMMARY_SCHEMA)
    return (
        reduce(DataFrame.union, tables)
        .groupBy("datasource", "column_name", "data_type")
        .agg(F.count("*"), F.count_if("has_value"), F.sum("number").cast("double"))
        .toDF(*_SUMMARY_SCHEMA.names)
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Return data records of valid files and headers of invalid ones, with a ``reason`` if rejected."""
    names = F.col("names")
    n_valid_names = F.size(F.array_remove(F.array_distinct(names), ""))
    file_reason = F.when(~is_well_formed_key("object_key"), reasons.MALFORMED_KEY).when(
        n_valid_names < F.greatest(F.size(names), F.lit(2)), reasons.BAD_HEADER
    )
    return (
        records.withColumn("reason", file_reason)
        .where((F.col("record_no") == 0) == F.isnotnull("reason"))
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("ragged"), reasons.RAGGED_RECORD)),
        )
        .withColumn("datasource", extract_datasource("object_key"))
        .withColumn(
            "folder", F.when(F.isnull("reason"), safe_folder_name(F.col("datasource")))
        )
        .drop("ragged")
    )


def _infer_table_specs(records: DataFrame) -> list[_TableSpec]:
    """Infer table schemas from a full scan, collecting only one row per column to the driver."""
    type_matches = [
        F.col("fields").rlike(rf"^(?:{pattern})\z")
        for pattern in _TYPE_PATTERNS.values()
    ]
    narrowest_rank = F.coalesce(
        *(F.when(is_match, rank) for rank, is_match in enumerate(type_matches))
    )
    columns = (
        records.select(
            "datasource", "folder", F.inline(F.arrays_zip("names", "fields"))
        )
        .groupBy("datasource", "folder", "names")
        .agg(F.coalesce(F.max(narrowest_rank), F.lit(len(_TYPE_PATTERNS) - 1)))
        .collect()
    )
    return [
        _TableSpec(
            *table_key,
            {name: list(_TYPE_PATTERNS)[rank] for *_, name, rank in table_columns},
        )
        for table_key, table_columns in groupby(
            sorted(columns), itemgetter("datasource", "folder")
        )
    ]


def _cast_records(records: DataFrame, spec: _TableSpec) -> DataFrame:
    def cast_column(name: str, data_type: str) -> Column:
        text = F.nullif(F.try_element_at("by_name", F.lit(name)), F.lit(""))
        return (F.translate(text, ",", ".") if data_type == "double" else text).cast(
            data_type
        )

    return records.withColumn("by_name", F.map_from_arrays("names", "fields")).select(
        *(
            cast_column(name, data_type).alias(name)
            for name, data_type in spec.types.items()
        ),
        F.struct("object_key", "record_no").alias(spec.origin_column()),
    )


def _unpivot_table(table: DataFrame, spec: _TableSpec) -> DataFrame:
    """Unpivot a stored table to one row per cell.

    Columns are referenced by position because their names may contain any character.
    """
    cells = [
        F.struct(
            F.lit(spec.datasource).alias("datasource"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.isnotnull(f"c{index}").alias("has_value"),
            F.when(
                F.lit(data_type != "string"), F.col(f"c{index}").cast(_DECIMAL_TYPE)
            ).alias("number"),
        )
        for index, (name, data_type) in enumerate(table.dtypes[:-1])
    ]
    renamed = table.toDF(*(f"c{index}" for index in range(len(table.columns))))
    return renamed.select(F.inline(F.array(*cells)))
