"""Analytics over the typed bulletin table (13 record columns, no key).

Every grouping here is a hash aggregate with map-side partial aggregation, so
a hot key (one class code or title may hold a large share of all rows) sends
one partial row per map task to its reducer instead of all of its rows. No job
uses a window partitioned by a data key; "first/last per key" is a ``min`` of
a struct whose fields encode the order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typedocs.functions.text import normal_title, strip
from typedocs.sources.schemas import RECORD_COLUMNS, RECORD_FIELDS

ONLINE = "Online"
MAIL = "Mail or In Person"


def exact_duplicates(table: DataFrame) -> DataFrame:
    """One row per distinct record (nulls equal), with ``copies``, its count."""
    return table.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _nulls_last_desc(c: Column) -> list[Column]:
    return [c.isNull(), -c]


def latest_by_class_code(table: DataFrame) -> DataFrame:
    """The current bulletin of each class code and the code's posting count.

    Latest means: greatest start_date, then greatest end_date, then greatest
    salary_end, then smallest salary_start, then smallest file_name, nulls
    last at every step. Chosen with ``min`` over a struct of order keys, an
    aggregate that combines map-side, so a hot class code stays cheap.
    """
    order = F.struct(
        F.col("start_date").isNull(), -F.unix_date("start_date"),
        F.col("end_date").isNull(), -F.unix_date("end_date"),
        F.col("salary_end").isNull(), -F.col("salary_end"),
        F.col("salary_start").isNull(), F.col("salary_start"),
        F.col("file_name").isNull(), F.col("file_name"),
        F.struct("file_name", "start_date", "end_date", "salary_start", "salary_end").alias("row"),
    )
    best = (
        table.where(F.col("classcode").isNotNull())
        .groupBy("classcode")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("postings"))
    )
    return best.select("classcode", "best.row.*", "postings")


def open_on(table: DataFrame, day: dt.date | str = "2019-06-01") -> DataFrame:
    """Bulletins open for applications on ``day``: start_date <= day <= end_date."""
    d = F.lit(day).cast("date")
    return table.where((F.col("start_date") <= d) & (d <= F.col("end_date"))).select(*RECORD_COLUMNS)


def salary_band_by_class(table: DataFrame) -> DataFrame:
    both = F.col("salary_start").isNotNull() & F.col("salary_end").isNotNull()
    mid = (F.col("salary_start") + F.col("salary_end")) / 2
    return (
        table.where(F.col("classcode").isNotNull())
        .groupBy("classcode")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count(F.when(both, 1)).alias("with_salary"),
            F.min("salary_start").alias("min_start"),
            F.max("salary_end").alias("max_end"),
            F.avg(F.when(both, mid)).alias("avg_mid"),
        )
    )


def selection_methods(selection: Column) -> Column:
    """Methods in a selection written ``[Essay, Interview]``: array of non-empty pieces."""
    inner = F.regexp_replace(F.regexp_replace(selection, r"^\[", ""), r"\]$", "")
    pieces = F.transform(F.split(inner, ", "), lambda p: strip(p))
    return F.filter(pieces, lambda p: p != "")


def selection_method_counts(table: DataFrame) -> DataFrame:
    """Per selection method: mentions (all occurrences) and bulletins holding it."""
    methods = table.select(selection_methods(F.col("selection")).alias("m")).where(
        F.col("m").isNotNull() & (F.size("m") > 0)
    )
    per_row = methods.select(
        F.explode(
            F.transform(
                F.array_distinct("m"),
                lambda x: F.struct(
                    x.alias("method"),
                    F.size(F.filter(F.col("m"), lambda y: y == x)).alias("n"),
                ),
            )
        ).alias("e")
    )
    return per_row.groupBy(F.col("e.method").alias("method")).agg(
        F.sum("e.n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("bulletins")
    )


def experience_education_matrix(table: DataFrame) -> DataFrame:
    return table.groupBy("experience_length", "education_length").agg(
        F.count(F.lit(1)).alias("bulletins")
    )


def application_channel_share(table: DataFrame) -> DataFrame:
    """Per month of opening: online, mail and other counts and the online share."""
    loc = F.col("application_location")
    agg = table.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        F.count(F.when(loc == ONLINE, 1)).alias("online"),
        F.count(F.when(loc == MAIL, 1)).alias("mail"),
        F.count(F.lit(1)).alias("_all"),
    )
    both = F.col("online") + F.col("mail")
    return agg.select(
        "month", "online", "mail",
        (F.col("_all") - both).alias("other"),
        F.when(both > 0, F.col("online") / both).alias("online_share"),
    )


def openings_by_month(table: DataFrame) -> DataFrame:
    return (
        table.where(F.col("start_date").isNotNull())
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bulletins"),
            F.count_distinct("classcode").alias("codes"),
            F.count_distinct(normal_title("file_name")).alias("titles"),
        )
    )


def date_salary_sanity(table: DataFrame) -> DataFrame:
    """One row per record and broken rule: end_before_start, salary_inverted, salary_half."""
    s, e = F.col("salary_start"), F.col("salary_end")
    broken = F.filter(
        F.array(
            F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
            F.when(e < s, F.lit("salary_inverted")),
            F.when(s.isNull() != e.isNull(), F.lit("salary_half")),
        ),
        lambda r: r.isNotNull(),
    )
    return table.select(*RECORD_COLUMNS, F.explode(broken).alias("rule"))


def missing_field_report(table: DataFrame) -> DataFrame:
    """Per record column: total rows, nulls, blank strings and the null share."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, dtype in RECORD_FIELDS:
        aggs.append(F.count(F.when(F.col(name).isNull(), 1)).alias(f"n_{name}"))
        if dtype.typeName() == "string":
            aggs.append(F.count(F.when(strip(name) == "", 1)).alias(f"b_{name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b_{name}"))
    wide = table.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(f"n_{n}").alias("nulls"), F.col(f"b_{n}").alias("blanks"))
            for n in RECORD_COLUMNS
        ])
    ).alias("c")
    out = wide.select("total", stacked)
    return out.select(
        "c.column_name", "total", "c.nulls", "c.blanks",
        F.when(F.col("total") > 0, F.col("c.nulls") / F.col("total")).alias("null_share"),
    )


def titled(table: DataFrame) -> DataFrame:
    """Rows with a file_name, with ``title``: the title key ignoring case and spacing."""
    return table.where(F.col("file_name").isNotNull()).withColumn("title", normal_title("file_name"))


def title_groups(table: DataFrame) -> DataFrame:
    return titled(table).groupBy("title").agg(
        F.count(F.lit(1)).alias("bulletins"),
        F.count_distinct("file_name").alias("spellings"),
        F.count_distinct("classcode").alias("codes"),
    )


def class_code_title_conflicts(table: DataFrame) -> DataFrame:
    """Class codes used with two or more distinct titles, titles sorted by code point."""
    grouped = (
        titled(table).where(F.col("classcode").isNotNull())
        .groupBy("classcode")
        .agg(F.array_sort(F.collect_set("title")).alias("titles"), F.count(F.lit(1)).alias("bulletins"))
    )
    return grouped.where(F.size("titles") >= 2).select(
        "classcode", "titles", F.size("titles").cast("bigint").alias("n_titles"), "bulletins"
    )


def top_titles(table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most posted titles, ranked 1.. by count, ties by title."""
    counts = titled(table).groupBy("title").agg(F.count(F.lit(1)).alias("bulletins"))
    top = counts.orderBy(F.desc("bulletins"), F.asc("title")).limit(n)
    w = Window.orderBy(F.desc("bulletins"), F.asc("title"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "title", "bulletins")


def duties_search(table: DataFrame, term: str = "inspection") -> DataFrame:
    """Bulletins whose duties contain ``term``, ignoring case."""
    hit = F.lower(F.col("duties")).contains(F.lower(F.lit(term)))
    return table.where(hit).select("file_name", "classcode", "duties")
