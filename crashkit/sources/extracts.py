"""Loading delivered extracts by column name, and writing CSV reports.

Offices deliver extracts as header CSV files whose column order can change
between deliveries and which may carry columns we do not know. The loader
therefore reads every CSV field as text, finds columns by header name, casts
them to the table's types and ignores the rest. Codes and ZIP codes stay
text, so ``NA``, ``00000`` and leading zeros survive and no type inference
pass over the data is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashkit.sources.schema import TABLE_COLUMNS, TABLE_KEYS

# RFC 4180 quoting: a quote inside a quoted value is written twice.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    # Only a field without quotes is NULL; a quoted empty one is empty text.
    "nullValue": "\u0000",
}


class MissingColumnError(ValueError):
    """A required key column is absent from a delivered extract."""


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def type_by_name(df: DataFrame, table: str, source: str = "input", required: Sequence[str] = ()) -> DataFrame:
    """Select the known columns of ``table`` from ``df`` by name and cast them.

    Unknown columns are dropped and known but absent columns become NULL. An
    absent key column, or one that the caller names as ``required``, raises
    :class:`MissingColumnError`.
    """
    present = {c.upper(): c for c in df.columns}
    missing = [k for k in dict.fromkeys([*TABLE_KEYS[table], *required]) if k not in present]
    if missing:
        raise MissingColumnError(
            f"{table}: column(s) {', '.join(missing)} missing from {source}; "
            f"found {', '.join(df.columns)}"
        )
    cols = []
    for name, dtype in TABLE_COLUMNS[table]:
        if name in present:
            found = F.col(f"`{present[name]}`")
            if not isinstance(dtype, T.StringType) and dict(df.dtypes)[present[name]] == "string":
                found = F.nullif(found, F.lit(""))
            cols.append(found.cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, read without a Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = file.getFileSystem(conf).open(file)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return lines.readLine()
    finally:
        lines.close()


def load_extract(
    spark: SparkSession,
    table: str,
    path: str,
    multi_line: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Load one extract delivered at ``path`` as a typed table.

    Each CSV file is read by its own header, so files of one delivery may order
    their columns differently. Columns named in ``required`` must be in all.

    ``path`` may be a Parquet file or folder (name ending in ``.parquet``) or
    header CSV files (a file, folder or glob). ``multi_line`` must be set when
    quoted CSV values can contain line breaks; it makes each file one task.
    """
    if _is_parquet(path):
        return type_by_name(spark.read.parquet(path), table, path, required)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).where("length > 0").select("path").sort("path").collect()]
    by_header = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda file: _first_line(spark, file), files)):
            by_header[header].append(file)
    if not by_header:
        return type_by_name(reader.csv(path), table, path, required)
    parts = [type_by_name(reader.csv(alike), table, alike[0], required) for alike in by_header.values()]
    return reduce(DataFrame.unionByName, parts)


def load_extracts(
    spark: SparkSession, paths: dict[str, str], multi_line: bool = False
) -> dict[str, DataFrame]:
    """Load several extracts, ``paths`` mapping table name to location."""
    return {t: load_extract(spark, t, p, multi_line) for t, p in paths.items()}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with one header CSV file holding ``df``.

    The result of an analysis is small, so one writer task is right and keeps
    the rows in the order the analysis sorted them. Spark writes through its
    commit protocol and ``overwrite`` removes whatever the folder held, so a
    rerun leaves neither stale nor partial files. NULL text is written as a
    quoted empty field, so that a row of one NULL still has its line, and spaces
    around values are kept.
    """
    texts = {c: F.coalesce(c, F.lit("")) for c, kind in df.dtypes if kind == "string"}
    (
        df.withColumns(texts).coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """``line, fields`` of a report written by :func:`write_csv_report`: its lines
    in file order from 0, the header, each with its values as text."""
    # A report is one file, which a multi-line read keeps in one task.
    rows = spark.read.option("quote", '"').option("escape", '"').option("multiLine", "true").csv(path)
    fields = F.array(*[F.coalesce(c, F.lit("")) for c in rows.columns])
    return rows.select(F.monotonically_increasing_id().cast("int").alias("line"), fields.alias("fields"))
