"""Bronze layer I/O: UTF-8 CSV files with a header row and string-typed columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import StructType

from formulary import schemas
from formulary.errors import MissingInputError
from formulary.sources.folders import largest_file_bytes, glob_paths, overwrite_writer


@dataclass(frozen=True)
class BronzeFormat:
    """Format specification for a bronze CSV file."""

    file_name: str
    source: str
    separator: str
    url_column: str
    schema: StructType


PREMIUM_LISTING = BronzeFormat(
    "premium_listing.csv", schemas.PREMIUM, ";", "url", schemas.PREMIUM_LISTING
)
PREMIUM_DETAIL = BronzeFormat(
    "premium_detail.csv", schemas.PREMIUM, ",", "url", schemas.PREMIUM_DETAIL
)
BUDGET_LISTING = BronzeFormat(
    "budget_listing.csv", schemas.BUDGET, ",", "product_url", schemas.BUDGET_LISTING
)
BUDGET_DETAIL = BronzeFormat(
    "budget_detail.csv", schemas.BUDGET, ",", "url", schemas.BUDGET_DETAIL
)
BUDGET_MERGED = BronzeFormat(
    "budget_merged.csv", schemas.BUDGET, ",", "product_url", schemas.BUDGET_MERGED
)
UPLOADED_FORMATS = (PREMIUM_LISTING, PREMIUM_DETAIL, BUDGET_MERGED)

# Follow RFC 4180: quotes are escaped by doubling and backslashes are literal. Spark's defaults
# would also trim fields and treat every line break as a record delimiter.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is overridden. Unicode noncharacters never occur in real text.
_NULL_SENTINEL = chr(0xFFFF) * 8
# Above this size, it is worth checking whether a file can be split across tasks.
SPLIT_BYTES = 16 << 20


def write_csv(
    table: DataFrame,
    path: str,
    separator: str = ",",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write a DataFrame as CSV, overwriting the output directory."""
    overwrite_writer(table, path).partitionBy(*partition_by).options(
        sep=separator, **CSV_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    multi_line: bool = True,
    file_names: str = "*",
) -> DataFrame:
    """Read CSV files as string columns named by the header, failing if headers differ between files.

    Spark cannot split files in multiline mode. If no field contains a line break, pass
    ``multi_line=False`` to read large files in parallel.
    """
    if not glob_paths(spark, path):
        raise MissingInputError(f"there is no file at {path}")
    return csv_reader(spark, separator, multi_line).load(
        path, pathGlobFilter=file_names
    )


def csv_reader(
    spark: SparkSession, separator: str = ",", multi_line: bool = True
) -> DataFrameReader:
    """Return a CSV reader that validates every header and distinguishes empty strings from nulls."""
    options = {
        "sep": separator,
        "multiLine": multi_line,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
    }
    return spark.read.format("csv").options(**options, **CSV_OPTIONS)


def write_bronze_csv(df: DataFrame, path: str, kind: BronzeFormat) -> None:
    """Overwrite a bronze file, writing the format's columns in schema order."""
    write_csv(df.select(*kind.schema.names), path, kind.separator)


def _has_one_line_per_record(spark: SparkSession, path: str) -> bool:
    """Check in a parallel scan that no line has unbalanced quotes, which would indicate a multiline record."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"'), lit("")))
    return spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def read_bronze_csv(spark: SparkSession, path: str, kind: BronzeFormat) -> DataFrame:
    """Read a bronze file and conform it to the format's schema. Only the URL column is required."""
    is_splittable = largest_file_bytes(
        spark, path
    ) > SPLIT_BYTES and _has_one_line_per_record(spark, path)
    df = read_csv(spark, path, kind.separator, multi_line=not is_splittable)
    if df.columns and kind.url_column not in df.columns:
        raise MissingInputError(
            f"{path} has no column '{kind.url_column}', only {df.columns}"
        )
    missing_columns = {
        name: lit(None).cast("string")
        for name in kind.schema.names
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*kind.schema.names)
