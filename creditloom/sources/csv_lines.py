"""Strict line-by-line CSV parsing for untrusted input.

Spark's CSV reader tolerates stray quotes and doesn't report why it rejected a line. These expressions
accept only well-formed lines and give a rejection reason for the rest. Fields may be double-quoted, in which
case commas are literal and quotes are escaped by doubling. Empty fields are null. Whitespace is not trimmed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.session import cached
from creditloom.sources.files import Location
from creditloom.sources.schemas import Schema

# Possessive quantifiers never backtrack, so matching is linear and safe on lines of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Ordered from narrowest to widest: each type accepts every value that the previous one does.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quote is unclosed or misplaced."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"), fields
    )


def _try_cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, or return null if it is empty, malformed or out of range."""
    if dtype in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))
    if dtype == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(text.try_cast(dtype)) < float("inf")),
            text.try_cast(dtype),
        )
    return F.when(text != "", text.try_cast(dtype))


def _split_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''").withColumn(
        "_fields", split_fields(F.col("line_text"))
    )


def parse_lines(lines: DataFrame, schema: Schema, keys: Sequence[str]) -> DataFrame:
    """Parse lines into typed columns and a ``problem`` column, skipping headers and empty lines.

    ``problem`` is null for a valid record. Otherwise it names the first failed check: ``quotes``, ``fields``
    (wrong field count), ``type`` or ``key`` (one of ``keys`` is null).
    """
    raw_fields = {name: F.get("_fields", index) for index, name in enumerate(schema)}
    typed = _split_data_lines(lines).withColumns(
        {
            name: _try_cast_field(raw_fields[name], dtype)
            for name, dtype in schema.items()
        }
    )
    rejection_reason = (
        F.when(F.col("_fields").isNull(), "quotes")
        .when(F.size("_fields") != len(schema), "fields")
        .when(
            reduce(
                or_,
                (
                    (text != "") & F.col(name).isNull()
                    for name, text in raw_fields.items()
                ),
            ),
            "type",
        )
        .when(reduce(or_, (F.col(key).isNull() for key in keys), F.lit(False)), "key")
    )
    return typed.withColumn("problem", rejection_reason).drop("_fields")


@dataclass(frozen=True)
class IngestResult:
    """The valid records and malformed lines written by an ingestion run."""

    records: DataFrame
    malformed: DataFrame


def ingest_lines(
    lines: DataFrame, schema: Schema, keys: Sequence[str], location: Location
) -> IngestResult:
    """Write valid records to a typed table and quarantine malformed lines with their source and rejection reason."""
    parsed = parse_lines(lines, schema, keys).withColumn(
        "line_text", F.expr("IF(problem IS NULL, NULL, line_text)")
    )
    with cached(parsed):
        records = parsed.filter("problem IS NULL").select("line_id", *schema)
        malformed = parsed.filter("problem IS NOT NULL").drop(*schema)
        return IngestResult(
            **location.write_tables({"records": records, "malformed": malformed})
        )


def infer_types(lines: DataFrame, field_count: int) -> DataFrame:
    """Return the non-empty value count (``filled``) and narrowest compatible type per file and field.

    Only well-formed lines with ``field_count`` fields are used.
    """
    valid_fields = F.when(F.size("_fields") == field_count, F.col("_fields"))
    exploded = _split_data_lines(lines).select(
        "file_name", F.posexplode(valid_fields).alias("place", "text")
    )
    text = F.col("text")
    integer_value = F.col("whole")
    type_index = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(integer_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(text.rlike(_DECIMAL_PATTERN), INFERRED_TYPES.index("double"))
        .when(text != "", INFERRED_TYPES.index("string"))
    )
    widest_type_index = F.coalesce(
        F.max("width"), F.lit(INFERRED_TYPES.index("string"))
    )
    return (
        exploded.withColumn("whole", _try_cast_field(text, "bigint"))
        .select(
            "file_name",
            (F.col("place") + 1).alias("field_no"),
            type_index.alias("width"),
        )
        .groupBy("file_name", "field_no")
        .agg(
            F.count("width").alias("filled"),
            F.lit(list(INFERRED_TYPES))[widest_type_index].alias("inferred_type"),
        )
    )
