"""Landed delimited files: table routing, validation, quarantine and audit.

Lines arrive as rows of (file_path, file_size, modified_at, line_no, line);
the table is the folder holding the file. Validation is a projection of
built-in expressions, so bad lines are found in the same pass that types
the good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = "~"
TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INT_RE = r"^-?[0-9]+$"
DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?$"

# Column layout of each landed table: (name, type, check) where check is
# "int", "decimal", "time" or None (any text, empty allowed).
LAYOUTS: dict[str, list[tuple[str, str, str | None]]] = {
    "wallet_events": [
        ("wallet_event_id", "bigint", "int"), ("user_id", "bigint", "int"),
        ("event_type", "string", None), ("amount", "decimal(18,2)", "decimal"),
        ("currency", "string", None), ("created_at", "timestamp_ntz", "time"),
        ("updated_at", "timestamp_ntz", "time"), ("note", "string", None),
    ],
    "device_tokens": [
        ("user_id", "bigint", "int"), ("idfv", "string", None), ("token", "string", None),
        ("platform", "string", None), ("registered_at", "timestamp_ntz", "time"),
    ],
}


def table_name(path: str | Column = "file_path") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]+)/[^/]+$", 1)


def _field(parts: Column, i: int) -> Column:
    v = F.try_element_at(parts, F.lit(i + 1))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def _passes(v: Column, check: str | None) -> Column:
    if check is None:
        return F.lit(True)
    if check == "int":
        return v.rlike(INT_RE) & v.try_cast("bigint").isNotNull()
    if check == "decimal":
        return v.rlike(DECIMAL_RE) & v.try_cast("decimal(18,2)").isNotNull()
    return v.rlike(TIME_RE) & v.try_cast("timestamp_ntz").isNotNull()


def validity(table: str) -> tuple[Column, list[Column]]:
    """(is_valid, typed columns) for lines of one landed table."""
    layout = LAYOUTS[table]
    parts = F.split(F.col("line"), SEP, -1)
    fields = [_field(parts, i) for i in range(len(layout))]
    ok = F.size(parts) == len(layout)
    for v, (_, _, check) in zip(fields, layout):
        if check is not None:
            ok = ok & F.coalesce(_passes(v, check), F.lit(False))
    typed = [F.when(ok, v.try_cast(t)).alias(name) for v, (name, t, _) in zip(fields, layout)]
    return ok, typed


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its table name and a validity flag (unknown tables are invalid)."""
    t = lines.withColumn("table_name", table_name())
    ok = F.lit(False)
    for name in LAYOUTS:
        valid, _ = validity(name)
        ok = F.when(F.col("table_name") == name, valid).otherwise(ok)
    return t.withColumn("valid", ok)


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Valid lines of one table, typed, with file_path and line_no."""
    t = lines.filter(table_name() == table)
    ok, typed = validity(table)
    return t.filter(ok).select(*typed, "file_path", "line_no")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail their table's layout, kept with file and line number."""
    return classify_lines(lines).filter(~F.col("valid")).select("file_path", "table_name", "line_no", "line")


class BadLineError(ValueError):
    """Raised in abort mode when a landed file holds a bad line."""


def first_bad_line(lines: DataFrame) -> tuple | None:
    """Abort mode: the first bad line (by file and line number), or None."""
    bad = quarantine(lines).orderBy("file_path", "line_no").limit(1).collect()
    return tuple(bad[0]) if bad else None


def load_audit(lines: DataFrame, max_pct: float = 1.0) -> DataFrame:
    """Accepted and rejected lines per file and whether the reject rate passes.

    Score = 200 * rejected / (2 * accepted + rejected); a file passes when
    nothing was rejected or the limit is above the score.
    """
    c = classify_lines(lines)
    g = c.groupBy("file_path", "table_name").agg(F.count(F.when(F.col("valid"), 1)).alias("accepted"),
                                                 F.count(F.when(~F.col("valid"), 1)).alias("rejected"))
    score = F.lit(200.0) * F.col("rejected") / (F.lit(2.0) * F.col("accepted") + F.col("rejected"))
    return g.withColumn("reject_score", score).withColumn(
        "passed", (F.col("rejected") == 0) | (F.lit(float(max_pct)) > F.col("reject_score")))


def landed_files(lines: DataFrame) -> DataFrame:
    """Distinct landed files with their table name and size."""
    return lines.select("file_path", "file_size", "modified_at").distinct().withColumn("table_name", table_name())


def pending_files(files: DataFrame, load_log: DataFrame, as_of: str, lookback_hours: int) -> DataFrame:
    """Files inside the lookback window with no error-free load log entry."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    ok = load_log.filter(F.col("success_yn") == "Y").select(F.col("file_name").alias("file_path"))
    f = files.filter((F.col("modified_at") >= start) & (F.col("modified_at") < end))
    return f.join(ok, "file_path", "left_anti").select("file_path", "table_name", "file_size")


def list_landed(spark, root: str) -> DataFrame:
    """Files under a landing folder (``date/hour/table/file``) with size and
    modification time, listed by the binary file source without reading content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        F.col("path").alias("file_path"), F.col("length").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    return files.withColumn("table_name", table_name())


def load_delimited(spark, paths, table: str, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Load landed delimited files of one table with its declared layout.

    Returns ``(rows, bad)``: typed rows tagged with their source file, and
    the raw text of malformed lines with their file. ``on_error="abort"``
    reads in fail-fast mode, so the first malformed line fails the load.
    """
    layout = LAYOUTS[table]
    ddl = ", ".join(f"`{n}` {t}" for n, t, _ in layout)
    reader = spark.read.option("sep", SEP).option("header", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    if on_error == "abort":
        df = reader.option("mode", "FAILFAST").schema(ddl).csv(paths)
        return df.withColumn("file_path", F.col("_metadata.file_path")), None
    df = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt") \
        .schema(ddl + ", _corrupt string").csv(paths).withColumn("file_path", F.col("_metadata.file_path"))
    # Spark refuses a query that reads only the corrupt-record column, so the
    # parsed fields travel with the raw line.
    bad = df.filter(F.col("_corrupt").isNotNull()).select("file_path", F.col("_corrupt").alias("line"),
                                                          *[n for n, _, _ in layout])
    rows = df.filter(F.col("_corrupt").isNull()).drop("_corrupt")
    return rows, bad
