"""Data-quality checks and profiles.

Every check is a lazy aggregate that reads its table once; several tables
are combined with ``unionByName`` so one Spark job answers for all of them.
Only the small report reaches the driver, where :func:`raise_on_failure`
turns a failed check into an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.functions import row_digest
from portwatch.specs import TableSpec

log = logging.getLogger(__name__)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name, row_count, distinct_row_count, not_empty, rows_unique``.

    Distinct rows compare all columns with NULL equal to NULL (rows holding
    a NULL are counted, which a plain multi-column distinct count skips), by
    their digests, so that no whole rows are held or sent.
    """
    counted = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*row_digest(df.columns)).alias("distinct_row_count"),
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_row_count",
        (F.col("row_count") > 0).alias("not_empty"),
        (F.col("row_count") == F.col("distinct_row_count")).alias("rows_unique"),
    )


def quality_report(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """:func:`table_counts` of each ``(name, table)``, one row per table."""
    return _union(table_counts(df, name) for name, df in tables)


def raise_on_failure(report: Sequence[Row], order: Sequence[str] | None = None) -> None:
    """Log the report, then raise ``ValueError`` naming the first table, in ``order``,
    that is empty or has repeats."""
    for r in report:
        log.info(
            "table %s: %s rows, %s distinct, not empty %s, rows unique %s",
            r["table_name"], r["row_count"], r["distinct_row_count"], r["not_empty"], r["rows_unique"],
        )
    by_name = {r["table_name"]: r for r in report}
    for name in order or [r["table_name"] for r in report]:
        r = by_name[name]
        if not r["not_empty"]:
            raise ValueError(f"{name} was written without any rows; look for a missing or empty input")
        if not r["rows_unique"]:
            raise ValueError(
                f"{name} holds {r['row_count'] - r['distinct_row_count']} repeated rows "
                f"among {r['row_count']}; every row should be there once"
            )


def key_check(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL and repeated values of ``spec``'s declared key in ``df``.

    One row: ``table_name, key_columns, null_key_rows, repeated_keys,
    rows_in_repeats, key_valid``.  Keys are counted per value with a partial
    aggregation, so a value held by a great many rows costs no more than one.
    """
    keys = [F.col(k) for k in spec.key]
    any_null = reduce(lambda a, b: a | b, [k.isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("__null", any_null)
    repeated = ~F.col("__null") & (F.col("n") > 1)
    repeats = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_repeats"),
    )
    return repeats.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(",".join(spec.key)).alias("key_columns"),
        "null_key_rows",
        "repeated_keys",
        "rows_in_repeats",
        ((F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)).alias("key_valid"),
    )


def foreign_key_checks(
    child: DataFrame,
    child_table: str,
    links: Sequence[tuple[str, DataFrame, str, str, str]],
) -> DataFrame:
    """Rows of ``child`` whose non-NULL code has no parent row, for each link.

    ``links`` holds ``(child_column, parent, parent_table, parent_column,
    compare)``; ``compare="number"`` reads both sides as numbers
    (``'101'`` matches ``101.0``), ``"text"`` compares exact text.  One row per
    link: ``child_table, child_column, parent_table, checked_rows,
    orphan_rows, orphan_codes``.

    The child is read once for all links: each row yields one (link, code)
    pair per non-NULL code, and pairs are counted per distinct code (partial
    counts before the shuffle), so the parent lookups handle one row per
    distinct code, not one per child row.
    """
    def key(c: Column, compare: str) -> Column:
        return c.try_cast("double").cast("string") if compare == "number" else c.cast("string")

    pairs = F.array(*[
        F.struct(F.lit(i).alias("link"), key(F.col(col), compare).alias("code"))
        for i, (col, _, _, _, compare) in enumerate(links)
    ])
    codes = (
        child.select(F.explode(pairs).alias("p")).select("p.link", "p.code")
        .where(F.col("code").isNotNull())
        .groupBy("link", "code").agg(F.count(F.lit(1)).alias("n"))
    )
    frames = []
    for i, (col, parent, parent_table, parent_col, compare) in enumerate(links):
        parents = parent.select(key(F.col(parent_col), compare).alias("pcode")).where(F.col("pcode").isNotNull()).distinct()
        mine = codes.where(F.col("link") == i)
        marked = mine.join(parents, mine["code"] == parents["pcode"], "left")
        orphan = F.col("pcode").isNull()
        frames.append(marked.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_codes"),
        ).select(
            F.lit(child_table).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.lit(parent_table).alias("parent_table"),
            "checked_rows",
            "orphan_rows",
            "orphan_codes",
        ))
    return _union(frames)


def foreign_key_check(
    child: DataFrame,
    child_table: str,
    child_column: str,
    parent: DataFrame,
    parent_table: str,
    parent_column: str,
    compare: str = "text",
) -> DataFrame:
    """:func:`foreign_key_checks` for a single link."""
    return foreign_key_checks(
        child, child_table, [(child_column, parent, parent_table, parent_column, compare)]
    )


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column, and all-NULL rows, per table.

    Empty text and NaN are values, not NULL.  One pass over each table.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        all_null = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in cols])
        aggs = [F.count(F.lit(1)).alias("__rows"), F.count_if(all_null).alias("__all_null")]
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
        counted = df.agg(*aggs)
        stacked = counted.select(
            "__rows",
            "__all_null",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ])).alias("c"),
        )
        frames.append(stacked.select(
            F.lit(name).alias("table_name"),
            F.col("c.column_name").alias("column_name"),
            F.col("c.null_count").alias("null_count"),
            F.try_divide(F.col("c.null_count"), F.col("__rows")).cast("double").alias("null_share"),
            F.col("__all_null").alias("all_null_rows"),
        ))
    return _union(frames)


def column_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL and distinct non-NULL values of every column of every table.

    Rows become narrow (column, value) pairs, counted per value on each input
    split before the shuffle and then per column.
    """
    frames = []
    for name, df in tables.items():
        pairs = F.array(*[
            # Adding zero makes both zeros of a fractional column one value.
            F.struct(F.lit(c).alias("column_name"), (F.col(f"`{c}`") + 0.0 if kind in ("double", "float") else F.col(f"`{c}`"))
                     .cast("string").alias("value"))
            for c, kind in df.dtypes
        ])
        values = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("value").alias("n"))
        # A table without rows still has its columns.
        no_values = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], values.schema)
        values = values.union(no_values)
        frames.append(values.groupBy("column_name").agg(
            F.sum("n").alias("non_null"), F.count("value").alias("distinct_values")
        ).select(F.lit(name).alias("table_name"), "column_name", "non_null", "distinct_values"))
    return _union(frames)


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each table (NULL equals NULL, NaN equals NaN)."""
    return _union(
        table_counts(df, name).select(
            "table_name",
            "row_count",
            F.col("distinct_row_count").alias("distinct_rows"),
            (F.col("row_count") - F.col("distinct_row_count")).alias("repeated_rows"),
        )
        for name, df in tables.items()
    )


def input_column_report(spark, tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table: how many names it must carry and which are missing.

    Only schemas are consulted; no data is read.
    """
    rows = []
    for name, cols in required.items():
        present = set(tables[name].columns) if name in tables else set()
        missing = sorted(c for c in cols if c not in present)
        rows.append((name, len(cols), ",".join(missing)))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("required", T.IntegerType()),
        T.StructField("missing", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def clean_code_list(
    codes: DataFrame, list_name: str, code: str, label: str, state: str | None,
    placeholder_prefixes: Sequence[str],
) -> DataFrame:
    """A code list with every field trimmed, blanks as NULL and repeated rows collapsed.

    Case and spelling are kept.  ``is_placeholder`` marks labels starting
    (ignoring case) with one of ``placeholder_prefixes``, and missing labels.
    """
    from portwatch.functions import blank_to_null, starts_with_any

    label_c = blank_to_null(label)
    cleaned = codes.select(
        F.lit(list_name).alias("list_name"),
        blank_to_null(code).alias("code"),
        label_c.alias("label"),
        (blank_to_null(state) if state else F.lit(None).cast("string")).alias("state_cd"),
    ).dropDuplicates()
    flag = F.col("label").isNull() | starts_with_any(F.col("label"), placeholder_prefixes)
    return cleaned.withColumn("is_placeholder", flag)
