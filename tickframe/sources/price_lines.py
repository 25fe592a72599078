"""Price files: discovery, validation and typed daily bars.

Input is a *lines* DataFrame with one row per data line of a price file:
``file_path, line_no, header, date, open, high, low, close, volume, open_int``
(all text except ``line_no``), fields already bound to their column by the
file's header.  :func:`lines_from_csv` builds it from CSV files on storage;
the ``price_lines`` table holds it ready-made.

Validation is a set of grouped aggregates that yield one verdict per file;
the verdicts join back to the lines by path.  Aggregates combine map-side,
so neither a huge file nor many copies of one file concentrate in a task.
Accepted lines are then hash-partitioned on ``symbol`` once for the
indicator windows: after rejection a ticker has at most one bar per
trading day, so the work per task is bounded by the calendar.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import columns as C
from tickframe.session import shuffle_partitions
from tickframe.schema import (
    PRICE_FILE_EXTENSION, REQUIRED_HEADER_FIELDS, SYMBOL_SUFFIX,
)

# Reasons a price file is rejected, in the order they are tested.
REJECT_REASONS = ["missing_column", "bad_number", "bad_date", "duplicate_date", "duplicate_symbol"]


def file_name(path: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(C.col(path), "/", -1)


def symbol_of(name: str | Column) -> Column:
    """Ticker of a file name: every ``.us.txt`` removed, case kept, other suffixes kept."""
    return F.replace(C.col(name), F.lit(SYMBOL_SUFFIX), F.lit(""))


def is_price_file(path: str | Column) -> Column:
    """Price files are names ending in ``.txt`` (exact case) at any depth."""
    return C.col(path).endswith(PRICE_FILE_EXTENSION)


def file_symbols(lines: DataFrame) -> DataFrame:
    """One row per distinct file (any extension): ``file_path, file_name, symbol``."""
    files = lines.select("file_path").distinct()
    return files.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        symbol_of(file_name("file_path")).alias("symbol"),
    )


def price_file_paths(lines: DataFrame) -> DataFrame:
    """Distinct price-file paths: names ending in ``.txt``, before any cap or rejection."""
    return lines.where(is_price_file("file_path")).select("file_path").distinct()


def count_price_files(lines: DataFrame) -> DataFrame:
    """One row ``n_files``: the number of price files found."""
    return price_file_paths(lines).agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))


def limit_price_files(lines: DataFrame, n: int = 2000) -> DataFrame:
    """The first ``n`` price files in binary path order, with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    ``n`` smallest paths), so no task ever holds the whole listing; the
    numbering then runs over at most ``n`` rows.
    """
    top = price_file_paths(lines).orderBy("file_path").limit(n)
    return top.select(
        "file_path",
        F.row_number().over(Window.orderBy("file_path")).cast("int").alias("rank"),
    )


def _header_has(field: str) -> Column:
    return F.array_contains(F.split(F.col("header"), ","), F.lit(field))


def _price_lines(lines: DataFrame) -> DataFrame:
    """Lines of price files as text, with ``symbol`` and ``file_name``."""
    name = file_name("file_path")
    return lines.where(is_price_file("file_path")).select(
        "file_path", "line_no", "header", "date", "open", "high", "low", "close", "volume",
        "open_int", symbol_of(name).alias("symbol"), name.alias("file_name"))


def _parsed(text: DataFrame) -> list[Column]:
    """Typed values of a text line (see :func:`typed_lines`)."""
    return [
        _header_has("OpenInt").alias("needs_open_int"),
        C.parse_iso_date("date").alias("date_value"),
        C.parse_decimal("open").alias("open_v"),
        C.parse_decimal("high").alias("high_v"),
        C.parse_decimal("low").alias("low_v"),
        C.parse_decimal("close").alias("close_v"),
        C.parse_integer("volume").alias("volume_v"),
        F.when(_header_has("OpenInt"), C.parse_integer("open_int")).alias("open_int_v"),
    ]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line of every price file with its text parsed and per-line flags.

    Columns: ``file_path, line_no, header, symbol, file_name, has_columns,
    needs_open_int, date_value, open_v, high_v, low_v, close_v, volume_v,
    open_int_v, bad_number_line, bad_date_line``.
    """
    text = _price_lines(lines)
    return text.select(
        "file_path", "line_no", "header", "symbol", "file_name",
        C.all_true([_header_has(f) for f in REQUIRED_HEADER_FIELDS]).alias("has_columns"),
        *_parsed(text),
        C.any_true([C.bad_decimal(c) for c in ("open", "high", "low", "close")]
                   + [C.bad_integer("volume")]).alias("bad_number_line"),
        C.bad_iso_date("date").alias("bad_date_line"),
    )


def file_verdicts(typed: DataFrame) -> DataFrame:
    """One row per price file: ``file_path, symbol, reason``.

    ``reason`` is NULL for an accepted file, else the first reason in
    :data:`REJECT_REASONS` that applies.  Every step is a grouped aggregate,
    so Spark combines rows map-side before any shuffle: a file with millions
    of lines, or a ticker with thousands of copies of its file, costs one
    partial-aggregate row per task rather than one oversized task.
    """
    # A date on two lines of one file repeats; NULL dates never count as repeats.  A bitmap
    # of 32,768 days marks the dates seen, so a file needs one or two rows per task.
    # A file's header is the same on all its lines; the column check runs once per file.
    day = F.unix_date("date_value")
    per_span = typed.groupBy("file_path", "symbol", F.bitmap_bucket_number(day).alias("_span")).agg(
        F.any_value("header").alias("header"),
        F.count("date_value").alias("_dated"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(day))).alias("_days"),
        F.bool_or("bad_number_line").alias("_num"),
        F.bool_or("bad_date_line").alias("_date"),
    )
    per_file = per_span.groupBy("file_path", "symbol").agg(
        F.any_value("header").alias("header"),
        F.bool_or("_num").alias("bad_number"),
        F.bool_or("_date").alias("bad_date"),
        F.bool_or(F.col("_dated") > F.col("_days")).alias("dup_date"),
    )
    early = (F.when(~F.col("has_columns"), F.lit("missing_column"))
             .when(F.col("bad_number"), F.lit("bad_number"))
             .when(F.col("bad_date"), F.lit("bad_date"))
             .when(F.col("dup_date"), F.lit("duplicate_date")))
    per_file = per_file.withColumns({
        "has_columns": C.all_true([_header_has(f) for f in REQUIRED_HEADER_FIELDS]),
    }).withColumn("early_reason", early)
    # A ticker read cleanly from more than one file is ambiguous.  The window
    # runs over the verdict table, one row per file, not over lines.
    clean = F.count(F.when(F.col("early_reason").isNull(), F.lit(1))).over(
        Window.partitionBy("symbol"))
    return per_file.select(
        "file_path", "symbol",
        F.coalesce(F.col("early_reason"),
                   F.when(clean > 1, F.lit("duplicate_symbol"))).alias("reason"),
    )


def annotate_lines(lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Text lines of every price file with the file's ``reason`` (NULL when accepted).

    The verdict table has one row per file.  The join on ``file_path`` is
    left to adaptive execution: it broadcasts the verdicts when their
    measured size is under the broadcast threshold, and otherwise plans a
    shuffled join whose oversized partitions (a hot file) are split.
    """
    if verdicts is None:
        verdicts = file_verdicts(typed_lines(lines))
    return _price_lines(lines).join(verdicts.select("file_path", "reason"), "file_path")


def rejected_files(verdicts: DataFrame) -> DataFrame:
    """One row per rejected price file: ``file_path, symbol, reason``."""
    return verdicts.where(F.col("reason").isNotNull()).select("file_path", "symbol", "reason")


def accepted_lines(annotated: DataFrame) -> DataFrame:
    """Lines of accepted files, typed, with a parsed date (NULL-date lines dropped).

    Columns: ``file_path, line_no, symbol, date, open, high, low, close,
    volume, open_int, needs_open_int``.  Hash-partitioned on ``symbol`` with
    the configured partition count, so per-ticker windows that follow need
    no further exchange; the text is parsed after that exchange, in parallel
    and only for accepted files.  An accepted file has one line per date and
    a ticker has one accepted file, so a ticker's partition share is bounded
    by the calendar, whatever the skew of the raw lines.
    """
    kept = annotated.where(F.col("reason").isNull()).drop("reason")
    # The window stages after this exchange are CPU-bound on few bytes, so the
    # partition count is the configured one rather than a size-based coalesce.
    kept = kept.repartition(shuffle_partitions(annotated.sparkSession), "symbol")
    typed = kept.select("file_path", "line_no", "symbol", *_parsed(kept))
    return typed.where(F.col("date_value").isNotNull()).select(
        "file_path", "line_no", "symbol",
        F.col("date_value").alias("date"),
        F.col("open_v").alias("open"), F.col("high_v").alias("high"),
        F.col("low_v").alias("low"), F.col("close_v").alias("close"),
        F.col("volume_v").alias("volume"), F.col("open_int_v").alias("open_int"),
        "needs_open_int",
    )


def identical_files(lines: DataFrame) -> DataFrame:
    """Price files whose lines equal another price file's, line for line.

    Columns: ``file_path, symbol, copy_of, n_copies``: ``copy_of`` is the
    first file of the group in binary path order and ``n_copies`` the group
    size (at least 2).  A file's fingerprint is its line count with exact
    decimal sums of two independent hashes of each line (line number,
    header and every field, NULLs included).  All are grouped aggregates
    that combine map-side, so neither a huge file nor thousands of copies of
    one file concentrate in a task.
    """
    fields = ["line_no", "header", "date", "open", "high", "low", "close", "volume", "open_int"]
    # Tag each field with its NULL-ness so a NULL and an empty text differ.
    tagged = [F.struct(F.col(c).isNull(), F.col(c)) for c in fields]
    price = lines.where(is_price_file("file_path"))
    per_file = price.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(*tagged).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(*tagged).cast("decimal(38,0)")).alias("_h2"),
    )
    key = ["_n", "_h1", "_h2"]
    groups = (per_file.groupBy(*key)
              .agg(F.min("file_path").alias("copy_of"), F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return per_file.join(groups, key).select(
        "file_path", symbol_of(file_name("file_path")).alias("symbol"), "copy_of",
        F.col("n_copies").cast("int").alias("n_copies"))


def load_bars(lines: DataFrame) -> DataFrame:
    """Typed daily bars of every accepted price file, unique on ``(symbol, date)``.

    Columns: ``symbol, date, open, high, low, close, volume, open_int`` and
    ``needs_open_int`` (the file's header lists ``OpenInt``, so a missing
    ``open_int`` makes the bar incomplete).
    """
    return accepted_lines(annotate_lines(lines)).drop("file_path", "line_no")


def union_series(lines: DataFrame) -> DataFrame:
    """Every line of every accepted price file, bound by header name (a bag union)."""
    return accepted_lines(annotate_lines(lines)).drop("needs_open_int")


def _csv_fields(line: str) -> Column:
    """The fields of a CSV line; commas within double quotes don't separate, and the quotes go."""
    quoted = F.transform(F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1), lambda f: F.replace(
        F.regexp_replace(f, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))
    return F.when(F.contains(F.col(line), F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def lines_from_csv(spark, root: str, glob: str = "*.txt") -> DataFrame:
    """Read price files under ``root`` (any depth) into the lines layout.

    Spark binds CSV columns by position when given a schema, so files are read as lines and
    their fields are bound by the names in each file's own first line; files with different
    column orders therefore stay correct.  A file of any size may be cut over several tasks: one
    row per cut, with the lines before it and the header, joins back to the lines.
    ``file_path`` is the path relative to ``root``; blank lines are skipped.  Fields may be
    quoted, but a line break always ends a line.
    """
    # Numbers of rows ascend within a task, which reads a cut from start to end.
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n").text(root)
             .select(F.replace("value", F.lit("\r"), F.lit("")).alias("value"), F.col("_metadata.file_path").alias("abs_path"),
                     F.col("_metadata.file_block_start").alias("cut"), F.monotonically_increasing_id().alias("row")))
    cuts = lines.groupBy("abs_path", "cut").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first_row"),
                                                F.min_by("value", "row").alias("first_line"))
    in_file = Window.partitionBy("abs_path").orderBy("cut")
    before = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    prefix = root.rstrip("/") + "/"
    prefix = prefix[len("file:"):] if prefix.startswith("file:") else prefix
    rel = F.regexp_replace(F.regexp_replace("abs_path", "^file:(//)?", ""), "^" + re.escape(prefix), "")
    cuts = cuts.select("abs_path", "cut", rel.alias("file_path"), (before - F.col("first_row")).alias("shift"),
                       F.first("first_line").over(in_file).alias("first_line")).withColumn("names", _csv_fields("first_line"))
    texts = lines.join(cuts, ["abs_path", "cut"]).select(
        "file_path", F.array_join("names", ",").alias("header"), "names", (F.col("row") + F.col("shift")).alias("pos"), "value")
    body = texts.where("pos > 0 and value != ''").withColumn("fields", _csv_fields("value"))

    def field(name: str) -> Column:
        pos = F.array_position("names", F.lit(name))
        return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))

    return body.select(
        "file_path", F.col("pos").cast("int").alias("line_no"), "header",
        field("Date").alias("date"), field("Open").alias("open"), field("High").alias("high"),
        field("Low").alias("low"), field("Close").alias("close"), field("Volume").alias("volume"),
        field("OpenInt").alias("open_int"),
    )
