"""Read raw tables with their declared schemas from Parquet or from CSV with a header row."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column, quoted
from creditloom.operators.columns import require_columns
from creditloom.session import run_concurrently, apply_wide_table_defaults
from creditloom.sources.files import Location
from creditloom.sources.schemas import RAW_SCHEMAS, Schema

FORMATS = ("parquet", "csv")
# If "true", quoted CSV fields may contain line breaks, but files are no longer splittable across tasks.
MULTI_LINE_SETTING = "spark.creditloom.csv.multiLine"
# Quotes are escaped by doubling. A null marker that never occurs in the data keeps "" distinct from null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\uffff",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def _schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def _csv_options(spark: SparkSession) -> dict[str, str]:
    return CSV_OPTIONS | {"multiLine": spark.conf.get(MULTI_LINE_SETTING, "false")}


def _cast_fields(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast CSV fields to ``schema``. Empty strings become null in non-string columns, and invalid values fail the job."""

    def cast_field(name: str, dtype: str) -> Column:
        field = column(name)
        cast_error = F.raise_error(
            F.concat(F.lit(f"MALFORMED_RECORD: {name} must be {dtype}, but is "), field)
        )
        return (
            field
            if dtype == "string"
            else F.when(field != "", F.coalesce(field.try_cast(dtype), cast_error))
        )

    return df.select(
        *(cast_field(name, dtype).alias(name) for name, dtype in schema.items())
    )


class RawTables:
    """Reader for an input folder that stores each table as a ``<name>.parquet`` or ``<name>.csv`` file or folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Schema] = RAW_SCHEMAS,
    ):
        apply_wide_table_defaults(spark)
        self.spark = spark
        self.folder = Location(spark, folder)
        self.schemas = schemas

    def locate(self, table: str) -> Location:
        """Find a table by case-insensitive file name, preferring Parquet."""
        file_names = {name.lower(): name for name in self.folder.children()}
        for file_format in FORMATS:
            if name := file_names.get(f"{table}.{file_format}"):
                return self.folder / name
        raise FileNotFoundError(
            f"Raw table {table} is missing: no {table}.parquet or .csv in {self.folder.path}"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table and conform it to its declared schema, failing if any column is missing."""
        schema = self.schemas[table]
        path = self.locate(table).path
        raw_df = (
            self._read_csv(path, schema)
            if path.lower().endswith(".csv")
            else self.spark.read.parquet(path)
        )
        if raw_df.dtypes == list(schema.items()):
            return raw_df
        require_columns(raw_df, schema, f"Raw table {table}")
        return raw_df.selectExpr(
            *(
                f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
                for name, dtype in schema.items()
            )
        )

    def read_all(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Read several tables, validating their schemas concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(self.read, table) for table in tables]
                ),
                strict=True,
            )
        )

    def register_views(self, tables: Collection[str]) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.read_all(tables).items():
            df.createOrReplaceTempView(name)

    def _read_csv(self, path: str, schema: Schema) -> DataFrame:
        """Read a CSV and cast its columns by header name, avoiding the extra pass for schema inference."""
        raw_df = self.spark.read.options(**_csv_options(self.spark)).csv(path)
        return _cast_fields(
            raw_df,
            {name: schema.get(name.lower(), "string") for name in raw_df.columns},
        )


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table from ``folder`` with its declared schema."""
    return RawTables(spark, folder).read(table)


def read_file_stream(
    source: Location,
    schema: Schema,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in the ``source`` folder as a streaming DataFrame with the given schema."""
    reader = source.spark.readStream.format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format != "csv":
        return reader.schema(_schema_to_ddl(schema)).load(source.path)
    csv_reader = reader.options(**_csv_options(source.spark)).schema(
        _schema_to_ddl(dict.fromkeys(schema, "string"))
    )
    return _cast_fields(csv_reader.load(source.path), schema)
