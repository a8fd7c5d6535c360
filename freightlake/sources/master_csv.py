"""Master-data exports delivered as UTF-8 CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_master_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of a CSV export, read with a declared schema.

    Fields are RFC 4180 quoted (a doubled quote inside quotes); a quoted field may span
    lines; an empty unquoted field is null while a quoted empty field is an empty
    string; booleans are read case-insensitively (``True``/``False``); dates are ISO.
    Text keeps leading zeros because nothing is inferred. Malformed rows fail the read
    rather than being dropped.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("encoding", "UTF-8")
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "").option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
