"""CSV staging files: headed, comma-separated, double-quote quoting, typed on load.

Values keep their leading and trailing blanks, commas, quotes, line breaks and non-ASCII text. A null is
written as \\N, which tells it from empty text; a field with nothing in it reads as null too. Loads
use a declared schema and FAILFAST, so one malformed row fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files below ``path`` (no index column)."""
    df.write.mode("overwrite").options(**_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Load headed CSV with a declared schema; any row that does not parse fails the load."""
    return (spark.read.schema(schema).options(**_OPTIONS).options(**options)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
