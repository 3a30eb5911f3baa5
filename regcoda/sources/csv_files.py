"""CSV files that carry a table without loss.

Fields follow RFC 4180: quotes are doubled and line breaks may stand inside
quotes.  An empty field is null, a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: A file with line breaks in quotes is read by one task, so files are kept short.
FILE_ROWS = 500_000
#: Stands for a quoted empty field while a file is read, as Spark would take it for null; U+FFFF is no character of any text.
_EMPTY = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, in place of earlier ones."""
    df.write.mode("overwrite").options(**_FORMAT, quoteAll=False, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, file_column: str | None = None) -> DataFrame:
    """Rows with the declared types; ``unfit_record`` holds the text of a record that doesn't fit them, else null.

    ``file_column`` names a further column for the path of each row's file.
    """
    full = StructType([*schema.fields]).add("unfit_record", StringType())
    rows = spark.read.schema(full).options(**_FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="unfit_record",
                                           enforceSchema=False, emptyValue=_EMPTY).csv(path)
    if file_column:
        rows = rows.select("*", F.col("_metadata.file_path").alias(file_column))
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({t: F.when(F.col(t) == _EMPTY, "").otherwise(F.col(t)) for t in texts})


def shifts(rows: DataFrame, file_column: str, sizes: dict[str, int]) -> DataFrame:
    """Per file: n_rows and ``shift``, the number of places that its values stand to the left of their header.

    ``sizes`` names neighbouring text columns that may be shifted in a circle, and
    the number of characters that most of each column's values have.  The shift
    with the most values of the right size wins, the smallest one in a tie.
    """
    columns, n = list(sizes), len(sizes)
    fits = [sum(F.count_if(F.length(F.trim(columns[(i - shift) % n])) == sizes[c]) for i, c in enumerate(columns)) for shift in range(n)]
    best = F.array_max(F.array(*[F.struct(count.alias("fits"), F.lit(-shift).alias("back")) for shift, count in enumerate(fits)]))
    return rows.groupBy(file_column).agg(F.count(F.lit(1)).alias("n_rows"), (-best["back"]).alias("shift"))


def realigned(rows: DataFrame, columns: list[str], shift: str = "shift") -> DataFrame:
    """Put values that stand ``shift`` places to the left back under their header."""
    n = len(columns)
    return rows.withColumns({c: F.element_at(F.array(*[F.col(columns[(i - k) % n]) for k in range(n)]), F.col(shift) + 1) for i, c in enumerate(columns)})
