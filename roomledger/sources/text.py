"""Tables as comma-separated text files with a header line, read and written without altering a value.

Quotes inside a value are doubled and line breaks stay inside the quotes, as
spreadsheets and databases write them.  An empty value without quotes is NULL,
one in quotes is the empty text.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Times carry their offset, so the session's time zone doesn't matter.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
}
#: Files are read whole, as a line break may lie inside a value; this keeps them small.
ROWS_PER_FILE = 1_000_000


def write_text_table(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as text files with a header line each; columns must have simple types."""
    (df.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""').option("maxRecordsPerFile", rows_per_file).csv(path))


def read_text_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text files with the declared ``schema``.

    A value that doesn't fit its type, or a header with other names, is an error, not a NULL.
    """
    # Spark replaces missing values by a text before it makes them NULL; no file can hold one made up only now.
    return (spark.read.schema(schema)
            .options(**_FORMAT, nullValue=uuid4().hex, emptyValue="", multiLine="true", mode="FAILFAST",
                     enforceSchema="false", maxCharsPerColumn="-1").csv(path))
