"""Headed CSV files with their original headers, read into typed columns.

Every field is read as text first: Spark's type inference would make a whole
column text as soon as one field says ``NA``, and a cast would read ``10d`` as
10.  Missing-value tokens become NULL, then each column is cast to its
declared type with ``try_cast``, so anything unparseable is NULL too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet and statistics exports write for a missing value.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
             "nan", "null"]


def read_csv(spark: SparkSession, path: str, rename: dict[str, str], schema: T.StructType,
             na_tokens=NA_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file (or folder of parts) into ``schema``.

    ``rename`` maps original headers (which may hold dots, brackets and
    spaces) to the schema's names; headers not in it are expected under the
    schema's own name.  Text is kept exactly, white space included.

    Quoted text may hold line breaks.  A file is then one task; without
    ``multi_line`` large files are split, and every line must be a row.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", multi_line).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    by_name = {v: k for k, v in rename.items()}
    cols = []
    for field in schema.fields:
        header = by_name.get(field.name, field.name)
        text = F.col(f"`{header}`")
        text = F.when(text.isin(na_tokens), F.lit(None).cast("string")).otherwise(text)
        value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)
