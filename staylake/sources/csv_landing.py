"""Landing of headed CSV files found by name at any depth under a root.

Spark's CSV reader binds columns by position, so files whose headers list
the same columns in another order (or with extra columns) would be silently
misread if scanned together.  The scan therefore reads each file's header
record first, groups the files by header, reads each group with a schema in that group's column order
and declared types, and aligns the groups by column name.  A column a file
lacks is NULL; an empty field is NULL; a value that cannot take its declared
type fails the job.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staylake.sources.raw import LANDING_COLUMNS
from staylake.sources.tables import Warehouse, row_counts

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # a header that disagrees with the schema fails
    "escape": '"',  # doubled quotes inside quoted fields
    "mode": "FAILFAST",  # a value that does not fit its type fails the job
}


# Texts that CSV readers of data-frame libraries take as a missing value.
COMMON_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def list_files(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """One row per file named ``file_name`` at any depth under ``root``.

    Uses the binary-file source with only ``path`` selected, so files are
    listed (by Spark's own file index) but not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_name)
        .load(root)
        .select("path")
    )


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of one CSV file, read to the end of its header record.

    The file is opened as Spark opens it, so any store that Spark can read
    works, with the session's credentials."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        header = lines.readLine() or ""
        # A line break inside a quoted name: the record goes on.
        while header.count('"') % 2 and (more := lines.readLine()) is not None:
            header += "\n" + more
    finally:
        lines.close()
    return next(csv.reader(io.StringIO(header.removeprefix("\ufeff"))), [])


def file_headers(spark: SparkSession, root: str, file_name: str) -> list[tuple[str, list[str]]]:
    """Path and column names of every file, in path order.  Only the header
    records reach the driver, which opens several files at a time."""
    paths = sorted(r["path"] for r in list_files(spark, root, file_name).collect())
    with ThreadPoolExecutor(16) as pool:
        return list(zip(paths, pool.map(lambda path: header_columns(spark, path), paths)))


def _schema(cols: Sequence[str], types: Mapping[str, str]) -> StructType:
    return StructType(
        [StructField(c, StructType.fromDDL(f"x {types.get(c, 'string')}").fields[0].dataType, True) for c in cols]
    )


def header_groups(spark: SparkSession, root: str, file_name: str) -> list[tuple[list[str], list[str]]]:
    """Files grouped by header: ``[(columns, paths), ...]`` ordered by the
    first path of each group.  Only file metadata reaches the driver."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, columns in file_headers(spark, root, file_name):
        groups.setdefault(tuple(columns), []).append(path)
    return [(list(columns), paths) for columns, paths in groups.items()]


def relative_path(spark: SparkSession, root: str) -> Column:
    """Path of the row's file (``_metadata.file_path``) relative to ``root``."""
    base = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    # The metadata path is percent-encoded; a plus sign in it is a plus sign.
    # Decoding is slow for every row, and few paths need it.
    path = F.col("_metadata.file_path")
    path = F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    return path.substr(F.instr(path, base) + F.lit(len(base)), F.lit(1 << 30))


def infer_types(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], multi_line: bool) -> dict[str, str]:
    """Types Spark infers for ``columns`` from the files ``paths`` (one extra
    pass over those files)."""
    inferred = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "true")
        .csv(list(paths))
        .schema
    )
    return {f.name: f.dataType.simpleString() for f in inferred.fields if f.name in set(columns)}


def _without_tokens(column: str, tokens: Sequence[str]) -> Column:
    text = F.col(f"`{column}`")
    return F.when(~text.isin(*tokens), text)


def scan_csv(
    spark: SparkSession,
    root: str,
    file_name: str,
    types: Mapping[str, str],
    multi_line: bool = True,
    source_column: str | None = "source_file",
    infer_undeclared: bool = False,
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Every CSV file named ``file_name`` under ``root`` as one DataFrame.

    ``types`` declares column types by name.  Columns not declared are read
    as text, or, with ``infer_undeclared``, take the type Spark infers from
    the files that carry them (an extra pass over those files only).  Output
    columns: the declared columns in declaration order, then any other
    columns in order of first appearance, then ``source_column`` (the file's
    path relative to ``root``) when given.

    Fields equal to one of ``null_tokens`` (whole and exact) are NULL; the
    empty field always is.  Any other text in a column of numbers, dates or
    times fails the job."""
    tokens = [t for t in null_tokens if t]
    groups = header_groups(spark, root, file_name)
    order = list(types)
    for cols, _ in groups:
        order += [c for c in cols if c not in order]
    types = dict(types)
    if infer_undeclared:
        for cols, paths in groups:
            undeclared = [c for c in cols if c not in types]
            if undeclared:
                types.update(infer_types(spark, paths, undeclared, multi_line))
    parts = []
    for cols, paths in groups:
        # With tokens to look for, every field is read as text and cast later.
        schema = _schema(cols, {} if tokens else types)
        df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(paths)
        if tokens:
            df = df.select(*[_without_tokens(c, tokens).cast(types.get(c, "string")).alias(c) for c in cols], "_metadata")
        if source_column:
            df = df.withColumn(source_column, relative_path(spark, root))
        parts.append(df)
    if not parts:
        empty = _schema(order, types)
        if source_column:
            empty = empty.add(source_column, "string")
        return spark.createDataFrame([], empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    final = order + ([source_column] if source_column else [])
    return out.select(*[F.col(f"`{c}`") for c in final])


def landing_types(dataset: str) -> dict[str, str]:
    return dict(LANDING_COLUMNS[dataset])


# Free text (host names, property descriptions) may hold line breaks inside
# quoted fields; bookings have none, so their files stay splittable.
MULTI_LINE = {"hosts": True, "listings": True, "bookings": False}


def ingest(
    warehouse: Warehouse,
    root: str,
    datasets: Sequence[str] = ("hosts", "listings", "bookings"),
    layer: str = "landing",
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Append every ``<dataset>.csv`` under ``root`` to landing table
    ``layer.<dataset>`` (created on first load) and report row counts after
    the load.  Loading the same files twice appends them twice.  Fields equal to
    one of ``null_tokens`` land as NULL."""
    tables = {}
    for ds in datasets:
        df = scan_csv(
            warehouse.spark, root, f"{ds}.csv", landing_types(ds), multi_line=MULTI_LINE.get(ds, True), null_tokens=null_tokens
        )
        tables[ds] = warehouse.append(df, layer, ds)
    return row_counts(tables)


def land_in_file_order(
    warehouse: Warehouse, root: str, dataset: str, layer: str = "landing", name: str | None = None
) -> DataFrame:
    """Append the files of ``dataset`` in path order, one append per run of
    consecutive files that share a header.  A header that gains a column
    widens the landing table; rows landed earlier read it as NULL."""
    spark = warehouse.spark
    types = landing_types(dataset)
    runs: list[tuple[list[str], list[str]]] = []
    for path, cols in file_headers(spark, root, f"{dataset}.csv"):
        if runs and runs[-1][0] == cols:
            runs[-1][1].append(path)
        else:
            runs.append((cols, [path]))
    table = name or dataset
    result = None
    for cols, paths in runs:
        df = (
            spark.read.schema(_schema(cols, types))
            .options(**CSV_OPTIONS)
            .option("multiLine", str(MULTI_LINE.get(dataset, True)).lower())
            .csv(paths)
            .withColumn("source_file", relative_path(spark, root))
        )
        result = warehouse.append(df, layer, table)
    return result
