"""Automated profiling of any table: kinds, overview, per-column statistics, frequencies,
extremes, histograms, text and time summaries, correlations, missing patterns, duplicates,
alerts and samples.

Each report is a small tidy DataFrame. The work is done by a few shapes of Spark job whose cost
does not grow with the number of columns in jobs: one wide aggregation for per-column counts and
moments, and an unpivot to ``(column, value)`` followed by a combinable ``groupBy`` for anything
that needs distinct values. Per-column top-n lists use ``row_number() <= n``, which Spark limits
inside each task before the shuffle. Exact quantiles and ranks use :mod:`mercato.operators.ranks`.

A cell is missing when it is null or, in a floating column, NaN; text such as 'NA' is a value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import (FLOAT_TYPES, NESTED_TYPES, NUMERIC_TYPES, col, is_missing,
                                       plain_double_text, value_text)
from mercato.operators.ranks import average_ranks, exact_quantiles

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]


def _null_if_bad(c):
    """Null for NaN and infinite results (statistics an infinite input leaves undefined)."""
    return F.when(~(F.isnan(c) | (F.abs(c) == float("inf"))), c)


def _long_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value)`` for present cells, the value as exact text (doubles in plain notation,
    with -0.0 read as 0.0)."""
    parts = []
    for c in columns:
        if isinstance(df.schema[c].dataType, FLOAT_TYPES):
            v = plain_double_text((col(c) + F.lit(0.0)).cast("double"))
        else:
            v = value_text(df, c)
        parts.append(F.struct(F.lit(c).alias("column"), F.when(~is_missing(df, c), v).alias("value")))
    return (df.select(F.explode(F.array(*parts)).alias("kv"))
            .select("kv.column", "kv.value").where(F.col("value").isNotNull()))


def _long_double(df: DataFrame, columns: list[str], finite_only: bool = False) -> DataFrame:
    """``(column, value)`` for present numeric cells as doubles."""
    parts = []
    for c in columns:
        v = col(c).cast("double")
        keep = ~is_missing(df, c)
        if finite_only:
            keep = keep & (F.abs(v) != float("inf"))
        parts.append(F.struct(F.lit(c).alias("column"), F.when(keep, v).alias("value")))
    return (df.select(F.explode(F.array(*parts)).alias("kv"))
            .select("kv.column", "kv.value").where(F.col("value").isNotNull()))


# --------------------------------------------------------------------------------------------
# kinds, overview, column summary
# --------------------------------------------------------------------------------------------

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def column_kinds(df: DataFrame, max_numeric_levels: int = 5, max_text_levels: int = 50) -> DataFrame:
    """Label each column numeric, categorical, boolean, datetime, text or unsupported.

    Strings are read for what they hold: yes/no or true/false text is boolean, yyyy-MM-dd text is
    datetime and number text is numeric. Numbers with at most 5 distinct values and strings with
    at most 50 are categorical. For strings, empty or blank text and 'NA' also count as missing.
    """
    checks, text_cols = [], []
    for i, f in enumerate(df.schema.fields):
        c, dt = col(f.name), f.dataType
        if isinstance(dt, T.StringType):
            t = F.trim(c)
            present = c.isNotNull() & (t != "") & (c != "NA")
            low = F.lower(t)
            checks += [
                F.count_if(present).alias(f"p{i}"),
                F.count_if(present & ~low.isin("yes", "no")).alias(f"yn{i}"),
                F.count_if(present & ~low.isin("true", "false")).alias(f"tf{i}"),
                F.count_if(present & ~(t.rlike(_DATE_RE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()))
                .alias(f"dt{i}"),
                F.count_if(present & t.try_cast("double").isNull()).alias(f"nm{i}"),
            ]
            text_cols.append((f.name, F.when(present, c)))
        elif isinstance(dt, NUMERIC_TYPES):
            text_cols.append((f.name, F.when(~is_missing(df, f.name), (c + F.lit(0)).cast("string"))
                              if isinstance(dt, FLOAT_TYPES) else c.cast("string")))
    stats = df.agg(*checks).first() if checks else None
    distinct = {}
    if text_cols:
        parts = [F.struct(F.lit(n).alias("column"), v.alias("value")) for n, v in text_cols]
        counts = (df.select(F.explode(F.array(*parts)).alias("kv")).select("kv.column", "kv.value")
                  .where(F.col("value").isNotNull()).distinct()
                  .groupBy("column").count().collect())
        distinct = {r[0]: r[1] for r in counts}
    rows = []
    for i, f in enumerate(df.schema.fields):
        dt, nd = f.dataType, distinct.get(f.name, 0)
        if isinstance(dt, T.BooleanType):
            kind = "boolean"
        elif isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            kind = "datetime"
        elif isinstance(dt, NUMERIC_TYPES):
            kind = "categorical" if nd <= max_numeric_levels else "numeric"
        elif isinstance(dt, T.StringType):
            has = stats[f"p{i}"] > 0
            if has and (stats[f"yn{i}"] == 0 or stats[f"tf{i}"] == 0):
                kind = "boolean"
            elif has and stats[f"dt{i}"] == 0:
                kind = "datetime"
            elif has and stats[f"nm{i}"] == 0:
                kind = "categorical" if nd <= max_numeric_levels else "numeric"
            else:
                kind = "categorical" if nd <= max_text_levels else "text"
        else:
            kind = "unsupported"
        rows.append((f.name, i + 1, kind))
    return df.sparkSession.createDataFrame(rows, "column string, position int, kind string")


def table_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and surplus duplicate rows, with their shares (one row)."""
    n_cols = len(df.columns)
    missing = [F.count_if(is_missing(df, c)) for c in df.columns]
    total_missing = sum(missing[1:], missing[0]) if missing else F.lit(0)
    distinct_rows = df.distinct().count()
    base = df.agg(F.count("*").alias("n_rows"), total_missing.cast("bigint").alias("missing_cells"))
    return base.select(
        "n_rows", F.lit(n_cols).cast("int").alias("n_columns"), "missing_cells",
        F.when(F.col("n_rows") > 0, F.col("missing_cells") / (F.col("n_rows") * n_cols)).alias("missing_share"),
        (F.col("n_rows") - F.lit(distinct_rows)).cast("bigint").alias("duplicate_rows"),
        F.when(F.col("n_rows") > 0, (F.col("n_rows") - F.lit(distinct_rows)) / F.col("n_rows"))
        .alias("duplicate_share"))


def value_count_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column, value, count)`` for every distinct present value of every column, value as text."""
    columns = columns or [f.name for f in df.schema.fields if not isinstance(f.dataType, NESTED_TYPES)]
    return _long_text(df, columns).groupBy("column", "value").agg(F.count("*").alias("count"))


def column_summary(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: present, missing, distinct and seen-once counts, and the distinct share."""
    spark = df.sparkSession
    counts = counts if counts is not None else value_count_table(df, df.columns)
    per_col = counts.groupBy("column").agg(F.count("*").alias("n_distinct"),
                                           F.count_if(F.col("count") == 1).alias("n_unique"))
    pres = df.agg(*[F.count_if(~is_missing(df, c)).alias(f"p{i}") for i, c in enumerate(df.columns)],
                  F.count("*").alias("n")).first()
    base = spark.createDataFrame([(c, i, int(pres[f"p{i}"]), int(pres["n"] - pres[f"p{i}"]))
                                  for i, c in enumerate(df.columns)],
                                 "column string, position int, n_present bigint, n_missing bigint")
    return (base.join(per_col, "column", "left")
            .select("column", "n_present", "n_missing",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
                    F.when(F.col("n_present") > 0, F.coalesce("n_distinct", F.lit(0)) / F.col("n_present"))
                    .alias("distinct_share"), "position")
            .orderBy("position").drop("position"))


def distinct_counts_approx(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: exact non-null count and an estimate of the distinct non-null values.

    HyperLogLog++ sketches (mergeable, fixed size per column) give the estimate in one pass; columns
    whose estimate is small enough that the true count may be at most ``exact_below`` are counted
    exactly in a second, cheap pass, so small cardinalities are always exact.
    """
    cols = [c for c in df.columns if not isinstance(df.schema[c].dataType, NESTED_TYPES)]
    first = df.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                   *[F.approx_count_distinct(col(c), rsd).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    approx = {c: int(first[f"a{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if approx[c] <= 2 * exact_below]
    if small:
        exact = (_long_text(df.select(*[col(c) for c in small]), small)
                 .distinct().groupBy("column").count().collect())
        found = {r[0]: int(r[1]) for r in exact}
        for c in small:
            approx[c] = found.get(c, 0)
    rows = [(c, int(first[f"n{i}"]), approx[c]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, n_present bigint, approx_distinct bigint")


# --------------------------------------------------------------------------------------------
# numeric statistics
# --------------------------------------------------------------------------------------------

_NUMERIC_SCHEMA = ("column string, n bigint, n_missing bigint, sum double, mean double, variance double, "
                   "std double, cv double, min double, max double, range double, p05 double, p25 double, "
                   "p50 double, p75 double, p95 double, iqr double, mad double, skewness double, "
                   "kurtosis double, n_zeros bigint, n_negative bigint, n_infinite bigint")


def _moments(df: DataFrame, columns: list[str]) -> dict:
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(columns):
        v = F.when(~is_missing(df, c), col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.sum(v).alias(f"s{i}"), F.avg(v).alias(f"m{i}"),
                 F.var_samp(v).alias(f"v{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.skewness(v).alias(f"g1{i}"), F.kurtosis(v).alias(f"g2{i}"),
                 F.count_if(v == 0).alias(f"z{i}"), F.count_if(v < 0).alias(f"neg{i}"),
                 F.count_if(F.abs(v) == float("inf")).alias(f"inf{i}")]
    return df.agg(*aggs).first().asDict()


def _finite(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else x


def numeric_summary(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """Descriptive statistics per numeric column (sample moments, quantiles, spread, shape).

    ``exact=True`` finds quantiles by exact ranks (a distributed sort); ``exact=False`` uses
    Greenwald-Khanna sketches (``percentile_approx``) whose rank error is at most ``n / accuracy``.
    Variance and deviation use divisor n - 1; skewness and kurtosis are the sample-adjusted G1 and
    excess G2. Statistics that need more rows than present, or divide by zero, are null.
    """
    columns = columns or numeric_columns(df)
    spark = df.sparkSession
    mom = _moments(df, columns)
    long = _long_double(df, columns).withColumnRenamed("column", "group")
    if exact:
        qs = exact_quantiles(long, list(QUANTILES))
    else:
        qrows = long.groupBy("group").agg(F.percentile_approx("value", list(QUANTILES), accuracy).alias("q")).collect()
        qs = {(r[0], p): float(r[1][j]) for r in qrows for j, p in enumerate(QUANTILES)}
    medians = {g: v for (g, p), v in qs.items() if p == 0.5}
    mads: dict = {}
    if medians:
        med = spark.createDataFrame([(g, float(v)) for g, v in medians.items()], "group string, med double")
        dev = long.join(F.broadcast(med), "group").select("group", F.abs(F.col("value") - F.col("med")).alias("value"))
        if exact:
            mads = {g: v for (g, p), v in exact_quantiles(dev, [0.5]).items()}
        else:
            mads = {r[0]: float(r[1]) for r in
                    dev.groupBy("group").agg(F.percentile_approx("value", 0.5, accuracy)).collect()}
    rows = []
    for i, c in enumerate(columns):
        n = int(mom[f"n{i}"])
        var = _finite(mom[f"v{i}"]) if n >= 2 else None
        std = math.sqrt(var) if var is not None else None
        mean = _finite(mom[f"m{i}"])
        lo, hi = mom[f"lo{i}"], mom[f"hi{i}"]
        g1, g2 = _finite(mom[f"g1{i}"]), _finite(mom[f"g2{i}"])
        skew = g1 * math.sqrt(n * (n - 1)) / (n - 2) if (n >= 3 and g1 is not None and var) else None
        kurt = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) if (n >= 4 and g2 is not None and var) else None
        q = [qs.get((c, p)) for p in QUANTILES]
        cv = std / mean if (std is not None and mean) else None
        rng = _finite(hi - lo) if lo is not None and hi is not None else None
        iqr = _finite(q[3] - q[1]) if q[3] is not None and q[1] is not None else None
        rows.append((c, n, int(mom["rows"]) - n, _finite(mom[f"s{i}"]), mean, var, std, _finite(cv), lo, hi, rng,
                     *[_finite(x) for x in q], iqr, _finite(mads.get(c)), skew, kurt,
                     int(mom[f"z{i}"]), int(mom[f"neg{i}"]), int(mom[f"inf{i}"])))
    return spark.createDataFrame(rows, _NUMERIC_SCHEMA)


# --------------------------------------------------------------------------------------------
# frequencies, extremes, histograms
# --------------------------------------------------------------------------------------------


def value_frequencies(df: DataFrame, n: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The ``n`` most common present values of every column with count and share of all rows;
    ties by the value's text in code-point order."""
    counts = counts if counts is not None else value_count_table(df, df.columns)
    rows = df.count()
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value"))
    pos = {c: i for i, c in enumerate(df.columns)}
    order = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("column", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                    (F.col("count") / F.lit(rows)).alias("share"), order[F.col("column")].alias("pos"))
            .orderBy("pos", "rank").drop("pos"))


def extreme_values(df: DataFrame, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` smallest (ascending) and largest (descending) distinct present values per numeric
    column, with the number of rows holding each."""
    columns = columns or numeric_columns(df)
    counts = _long_double(df, columns).groupBy("column", "value").agg(F.count("*").alias("count"))
    lo = Window.partitionBy("column").orderBy(F.col("value").asc())
    hi = Window.partitionBy("column").orderBy(F.col("value").desc())
    mins = (counts.withColumn("rank", F.row_number().over(lo)).where(F.col("rank") <= n)
            .withColumn("side", F.lit("min")))
    maxs = (counts.withColumn("rank", F.row_number().over(hi)).where(F.col("rank") <= n)
            .withColumn("side", F.lit("max")))
    return (mins.unionByName(maxs)
            .select("column", "side", F.col("rank").cast("int"), "value", F.col("count").cast("bigint")))


def _bin_expr(value, lo, hi, bins):
    return F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((value - lo) / (hi - lo) * bins).cast("int") + 1))


def histograms(df: DataFrame, bins: int = 50, columns: list[str] | None = None) -> DataFrame:
    """Equal-width bins per numeric column over finite present values, the last bin closed;
    every bin listed, empty ones with 0. A constant column has one bin holding every value."""
    columns = columns or numeric_columns(df)
    long = _long_double(df, columns, finite_only=True)
    ranges = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    counted = (long.join(F.broadcast(ranges), "column")
               .groupBy("column", _bin_expr(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
               .agg(F.count("*").alias("count")))
    all_bins = (ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), 1)
                                                            .otherwise(bins))))
                .select("column", "bin", "lo", "hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    pos = {c: i for i, c in enumerate(columns)}
    order = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    return (all_bins.join(counted, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    order[F.col("column")].alias("pos"))
            .orderBy("pos", "bin").drop("pos"))


# --------------------------------------------------------------------------------------------
# text and time
# --------------------------------------------------------------------------------------------

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def text_summary(texts: DataFrame, column: str) -> DataFrame:
    """Length statistics of a text column in code points: present and blank counts, min, max,
    mean and median (interpolated) length."""
    c = col(column)
    base = texts.agg(F.count(c).alias("n_present"),
                     F.count_if(c.isNotNull() & c.rlike(r"^\s*$")).alias("n_empty"),
                     F.min(F.length(c)).alias("min_length"), F.max(F.length(c)).alias("max_length"),
                     F.avg(F.length(c)).alias("mean_length")).first()
    lengths = texts.where(c.isNotNull()).select(F.lit("len").alias("group"),
                                                F.length(c).cast("double").alias("value"))
    med = exact_quantiles(lengths, [0.5]).get(("len", 0.5)) if base["n_present"] else None
    return texts.sparkSession.createDataFrame(
        [(int(base["n_present"]), int(base["n_empty"]), base["min_length"], base["max_length"],
          base["mean_length"], med)],
        "n_present bigint, n_empty bigint, min_length int, max_length int, mean_length double, median_length double")


def text_word_frequencies(texts: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most common words: maximal runs of Unicode letters and digits, lower-cased."""
    words = (texts.where(col(column).isNotNull())
             .select(F.explode(F.split(col(column), WORD_SPLIT)).alias("word"))
             .select(F.lower("word").alias("word"))
             .where(F.col("word") != ""))
    counts = words.groupBy("word").agg(F.count("*").alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col("word"))
    top = counts.orderBy(F.col("count").desc(), F.col("word")).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def text_character_frequencies(texts: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most common characters (code points, as stored)."""
    counts = (texts.select(F.explode(F.regexp_extract_all(col(column), F.lit("(?s)."), F.lit(0))).alias("character"))
              .groupBy("character").agg(F.count("*").alias("count")))
    order = [F.col("count").desc(), F.col("character")]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "character", "count")


def datetime_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Earliest, latest and span in days of each timestamp column, with present and missing counts."""
    columns = columns or timestamp_columns(df)
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(col(c)).alias(f"n{i}"), F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        lo, hi = r[f"lo{i}"], r[f"hi{i}"]
        span = (hi - lo).total_seconds() / 86400.0 if lo is not None else None
        rows.append((c, int(r[f"n{i}"]), int(r["rows"] - r[f"n{i}"]), lo, hi, span))
    return df.sparkSession.createDataFrame(
        rows, "column string, n_present bigint, n_missing bigint, earliest timestamp_ntz, "
              "latest timestamp_ntz, span_days double")


def _micros(c):
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    since = c.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    part = {unit: F.extract(F.lit(unit), since) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    seconds = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 3600 + part["MINUTE"] * 60
    return seconds * 1_000_000 + (part["SECOND"] * 1_000_000).cast("bigint")


def to_ts(micros):
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def datetime_histograms(df: DataFrame, bins: int = 50, columns: list[str] | None = None) -> DataFrame:
    """Equal-width time histograms, bins computed exactly in whole microseconds."""
    columns = columns or timestamp_columns(df)
    parts = [F.struct(F.lit(c).alias("column"), _micros(col(c)).alias("t")) for c in columns]
    long = df.select(F.explode(F.array(*parts)).alias("kv")).select("kv.column", "kv.t").where(F.col("t").isNotNull())
    ranges = long.groupBy("column").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    span = F.col("hi") - F.col("lo")
    b = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.expr(f"((t - lo) * {bins}) div (hi - lo)") + 1))
    counted = long.join(F.broadcast(ranges), "column").groupBy("column", b.alias("bin")).agg(F.count("*").alias("count"))
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.when(span == 0, 1).otherwise(bins))))
    lower = F.col("lo") + F.expr(f"((bin - 1) * (hi - lo)) div {bins}")
    upper = F.col("lo") + F.expr(f"(bin * (hi - lo)) div {bins}")
    pos = {c: i for i, c in enumerate(columns)}
    order = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    return (all_bins.join(counted, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"),
                    F.when(span == 0, to_ts(F.col("lo"))).otherwise(to_ts(lower)).alias("lower"),
                    F.when(span == 0, to_ts(F.col("hi"))).otherwise(to_ts(upper)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    order[F.col("column")].alias("pos"))
            .orderBy("pos", "bin").drop("pos"))


# --------------------------------------------------------------------------------------------
# correlations and interactions
# --------------------------------------------------------------------------------------------


def _pairs(columns):
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def _pair_rows(df: DataFrame, pairs, finite_only: bool = False) -> DataFrame:
    """``(pair, a, b)`` for rows where both cells of the pair are present (optionally finite)."""
    parts = []
    for j, (a, b) in enumerate(pairs):
        ok = ~is_missing(df, a) & ~is_missing(df, b)
        va, vb = col(a).cast("double"), col(b).cast("double")
        if finite_only:
            ok = ok & (F.abs(va) != float("inf")) & (F.abs(vb) != float("inf"))
        parts.append(F.when(ok, F.struct(F.lit(j).alias("pair"), va.alias("a"), vb.alias("b"))))
    return (df.select(F.explode(F.array(*parts)).alias("kv")).where(F.col("kv").isNotNull())
            .select("kv.pair", "kv.a", "kv.b"))


def _pearson(x, y):
    """Pearson correlation, null when either side is constant or fewer than two rows."""
    sd = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count("*") >= 2) & (sd > 0), F.covar_samp(x, y) / sd)


def spearman_correlations(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Spearman correlation for every pair of numeric columns over rows where both are present:
    the Pearson correlation of average ranks (ties share their mean rank)."""
    spark = df.sparkSession
    columns = columns or numeric_columns(df)
    pairs = _pairs(columns)
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, n_rows bigint, correlation double")
    rows = _pair_rows(df, pairs)
    long = rows.select(F.concat_ws(":", F.col("pair").cast("string"), F.lit("a")).alias("group"),
                       F.col("a").alias("value")).unionByName(
        rows.select(F.concat_ws(":", F.col("pair").cast("string"), F.lit("b")).alias("group"),
                    F.col("b").alias("value")))
    ranks = average_ranks(long)
    ra = ranks.select(F.col("group").alias("ga"), F.col("value").alias("a"), F.col("rank").alias("ra"))
    rb = ranks.select(F.col("group").alias("gb"), F.col("value").alias("b"), F.col("rank").alias("rb"))
    ranked = (rows.withColumn("ga", F.concat_ws(":", F.col("pair").cast("string"), F.lit("a")))
              .withColumn("gb", F.concat_ws(":", F.col("pair").cast("string"), F.lit("b")))
              .join(ra, ["ga", "a"]).join(rb, ["gb", "b"]))
    stats = {r["pair"]: (int(r["n"]), r["corr"]) for r in
             ranked.groupBy("pair").agg(F.count("*").alias("n"), _pearson(F.col("ra"), F.col("rb")).alias("corr"))
             .collect()}
    out = [(a, b, stats.get(j, (0, None))[0], stats.get(j, (0, None))[1]) for j, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(out, "column_a string, column_b string, n_rows bigint, correlation double")


def cramers_v(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Cramér's V for every pair of the given categorical columns, or for the given ``pairs`` (values
    as stored, nulls left out): ``sqrt(chi2 / (n (min(r, c) - 1)))`` from Pearson's chi-square of the
    contingency counts."""
    spark = df.sparkSession
    pairs = _pairs(columns) if pairs is None else pairs
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, n_rows bigint, cramers_v double")
    parts = [F.when(col(a).isNotNull() & col(b).isNotNull(),
                    F.struct(F.lit(j).alias("pair"), col(a).cast("string").alias("a"), col(b).cast("string").alias("b")))
             for j, (a, b) in enumerate(pairs)]
    cells = (df.select(F.explode(F.array(*parts)).alias("kv")).where(F.col("kv").isNotNull())
             .select("kv.pair", "kv.a", "kv.b").groupBy("pair", "a", "b").agg(F.count("*").alias("o")))
    row_tot = cells.groupBy("pair", "a").agg(F.sum("o").alias("ra"))
    col_tot = cells.groupBy("pair", "b").agg(F.sum("o").alias("cb"))
    stats = (cells.join(row_tot, ["pair", "a"]).join(col_tot, ["pair", "b"])
             .groupBy("pair").agg(F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb"))).alias("s"),
                                  F.sum("o").alias("n"), F.count_distinct("a").alias("r"),
                                  F.count_distinct("b").alias("c")).collect())
    found = {r["pair"]: r for r in stats}
    out = []
    for j, (a, b) in enumerate(pairs):
        r = found.get(j)
        if r is None:
            out.append((a, b, 0, None))
            continue
        n, k = int(r["n"]), min(int(r["r"]), int(r["c"]))
        chi2 = n * (float(r["s"]) - 1.0)
        v = math.sqrt(max(chi2, 0.0) / (n * (k - 1))) if k >= 2 else None
        out.append((a, b, n, v))
    return spark.createDataFrame(out, "column_a string, column_b string, n_rows bigint, cramers_v double")


def mixed_correlations(df: DataFrame, numeric: list[str], categorical: list[str], bins: int = 10) -> DataFrame:
    """Cramér's V of every numeric column, its finite values cut into ``bins`` equal widths, with every
    categorical one."""
    values = {c: F.when(~is_missing(df, c) & (F.abs(col(c).cast("double")) != float("inf")), col(c).cast("double")) for c in numeric}
    ends = [f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(values.values()) for f in (F.min, F.max)]
    r = df.agg(*ends).first() if ends else None
    binned = [F.when(v.isNotNull(), _bin_expr(v, F.lit(r[f"min{i}"]).cast("double"), F.lit(r[f"max{i}"]).cast("double"), bins)).alias(c)
              for i, (c, v) in enumerate(values.items())]
    return cramers_v(df.select(*binned, *[col(c) for c in categorical]), [], [(a, b) for a in numeric for b in categorical])


def interactions(df: DataFrame, bins: int = 20, columns: list[str] | None = None) -> DataFrame:
    """2-D bin counts per pair of numeric columns over rows where both cells are present and finite."""
    columns = columns or numeric_columns(df)
    pairs = _pairs(columns)
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "column_x string, column_y string, bin_x int, bin_y int, count bigint")
    rows = _pair_rows(df, pairs, finite_only=True)
    ranges = rows.groupBy("pair").agg(F.min("a").alias("alo"), F.max("a").alias("ahi"),
                                      F.min("b").alias("blo"), F.max("b").alias("bhi"))
    names = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(pairs)], "pair int, column_x string, column_y string")
    return (rows.join(F.broadcast(ranges), "pair")
            .groupBy("pair", _bin_expr(F.col("a"), F.col("alo"), F.col("ahi"), bins).alias("bin_x"),
                     _bin_expr(F.col("b"), F.col("blo"), F.col("bhi"), bins).alias("bin_y"))
            .agg(F.count("*").alias("count"))
            .join(F.broadcast(names), "pair")
            .select("column_x", "column_y", F.col("bin_x").cast("int"), F.col("bin_y").cast("int"),
                    F.col("count").cast("bigint"))
            .orderBy("column_x", "column_y", "bin_x", "bin_y"))


# --------------------------------------------------------------------------------------------
# missing values, duplicates, alerts, samples
# --------------------------------------------------------------------------------------------


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows per pattern of missing cells ('1' missing, '0' present, one character per column)."""
    flags = [F.when(is_missing(df, c), F.lit("1")).otherwise(F.lit("0")) for c in df.columns]
    pattern = F.concat(*flags) if flags else F.lit("")
    return (df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count("*").alias("count"))
            .select("pattern", (F.length("pattern") - F.length(F.regexp_replace("pattern", "1", ""))).cast("int")
                    .alias("n_missing_columns"), "count")
            .orderBy(F.col("count").desc(), "pattern"))


def null_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of the missing-cell indicators of every pair of columns (one pass)."""
    cols = df.columns
    pairs = _pairs(cols)
    ind = {c: F.when(is_missing(df, c), 1).otherwise(0) for c in cols}
    aggs = [F.count("*").alias("n")] + [F.sum(ind[c]).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(ind[a] * ind[b]).alias(f"x{j}") for j, (a, b) in enumerate(pairs)]
    r = df.agg(*aggs).first()
    n = int(r["n"])
    out = []
    idx = {c: i for i, c in enumerate(cols)}
    for j, (a, b) in enumerate(pairs):
        sa, sb, sab = int(r[f"s{idx[a]}"] or 0), int(r[f"s{idx[b]}"] or 0), int(r[f"x{j}"] or 0)
        va, vb = n * sa - sa * sa, n * sb - sb * sb
        corr = (n * sab - sa * sb) / math.sqrt(va * vb) if va > 0 and vb > 0 else None
        out.append((a, b, corr))
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, correlation double")


def duplicate_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most repeated whole rows with their counts (nulls equal nulls, NaN equals NaN);
    ties by the row's values ascending, nulls first."""
    cols = [col(c) for c in df.columns]
    return (df.groupBy(*cols).agg(F.count("*").alias("count")).where(F.col("count") > 1)
            .orderBy(F.col("count").desc(), *[c.asc_nulls_first() for c in cols]).limit(n))


def sample_rows(df: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The first ``n`` and last ``n`` rows under ``order_by`` (a top-n in each direction)."""
    head = df.orderBy(col(order_by).asc()).limit(n)
    tail = df.orderBy(col(order_by).desc()).limit(n)
    wh = Window.orderBy(col(order_by).asc())
    wt = Window.orderBy(col(order_by).desc())
    cols = [col(c) for c in df.columns]
    return (head.select(F.lit("head").alias("side"), F.row_number().over(wh).cast("int").alias("rank"), *cols)
            .unionByName(tail.select(F.lit("tail").alias("side"), F.row_number().over(wt).cast("int").alias("rank"),
                                     *cols)))


def quality_alerts(df: DataFrame, summary: DataFrame | None = None, numeric: DataFrame | None = None,
                   kinds: DataFrame | None = None, overview: DataFrame | None = None,
                   counts: DataFrame | None = None) -> DataFrame:
    """Data quality warnings: ``column`` (null for table-level alerts), ``alert`` and ``value``.

    Alerts: constant (one distinct value), unique (all present values distinct), missing (over 1%
    of cells), zeros (over 1%), infinite, high_cardinality (categorical/text over 50 levels), skewed
    (absolute skewness over 20), imbalance (1 minus normalised entropy over 0.5 for categorical
    columns), high_correlation (over 0.5: absolute Spearman of two numeric columns, Cramér's V if one
    is categorical), duplicates and empty table.
    """
    spark = df.sparkSession
    counts = counts if counts is not None else value_count_table(df, df.columns)
    summary = summary if summary is not None else column_summary(df, counts)
    kinds = kinds if kinds is not None else column_kinds(df)
    overview = overview if overview is not None else table_overview(df)
    num_cols = numeric_columns(df)
    numeric = numeric if numeric is not None else (numeric_summary(df, num_cols, exact=False) if num_cols else None)
    ov = overview.first()
    alerts = []
    if ov["n_rows"] == 0:
        alerts.append((None, "empty", 0.0))
    if ov["duplicate_rows"]:
        alerts.append((None, "duplicates", float(ov["duplicate_rows"])))
    kind = {r["column"]: r["kind"] for r in kinds.collect()}
    for r in summary.collect():
        c = r["column"]
        total = r["n_present"] + r["n_missing"]
        if r["n_distinct"] == 1:
            alerts.append((c, "constant", 1.0))
        if r["n_present"] > 0 and r["n_unique"] == r["n_present"] and r["n_distinct"] > 1:
            alerts.append((c, "unique", float(r["n_distinct"])))
        if total and r["n_missing"] / total > 0.01:
            alerts.append((c, "missing", r["n_missing"] / total))
        if kind.get(c) in ("categorical", "text") and r["n_distinct"] > 50:
            alerts.append((c, "high_cardinality", float(r["n_distinct"])))
    if numeric is not None:
        for r in numeric.collect():
            total = r["n"] + r["n_missing"]
            if total and r["n_zeros"] / total > 0.01:
                alerts.append((r["column"], "zeros", r["n_zeros"] / total))
            if r["n_infinite"]:
                alerts.append((r["column"], "infinite", float(r["n_infinite"])))
            if r["skewness"] is not None and abs(r["skewness"]) > 20:
                alerts.append((r["column"], "skewed", float(r["skewness"])))
    cat = [c for c, k in kind.items() if k in ("categorical", "boolean")]
    if cat:
        cat_counts = counts.where(F.col("column").isin(cat))
        totals = cat_counts.groupBy("column").agg(F.sum("count").alias("tot"))
        ent = (cat_counts.join(F.broadcast(totals), "column")
               .groupBy("column").agg(F.count("*").alias("k"),
                                      (-F.sum(F.col("count") / F.col("tot") * F.log(F.col("count") / F.col("tot"))))
                                      .alias("h")).collect())
        for r in ent:
            if r["k"] > 1:
                imbalance = 1.0 - r["h"] / math.log(r["k"])
                if imbalance > 0.5:
                    alerts.append((r["column"], "imbalance", imbalance))
    if len(num_cols) >= 2:
        for r in spearman_correlations(df, num_cols).collect():
            if r["correlation"] is not None and abs(r["correlation"]) > 0.5:
                alerts.append((r["column_a"], "high_correlation", float(r["correlation"])))
    measures = [c for c in num_cols if c not in cat]
    for r in cramers_v(df, cat).unionByName(mixed_correlations(df, measures, cat)).collect():
        if r["cramers_v"] is not None and r["cramers_v"] > 0.5:
            alerts.append((r["column_a"], "high_correlation", float(r["cramers_v"])))
    return spark.createDataFrame(alerts, "column string, alert string, value double")


# --------------------------------------------------------------------------------------------
# Reference SQL over the two uploaded sample tables, for DuckDB.
# --------------------------------------------------------------------------------------------

_SEG_LONG = """
WITH t AS (
    SELECT CAST(Age AS DOUBLE) AS Age, CAST(Income AS DOUBLE) AS Income,
           CASE WHEN isnan(SpendingScore) THEN NULL ELSE SpendingScore END AS SpendingScore,
           CASE WHEN isnan(Savings) THEN NULL ELSE Savings END AS Savings
    FROM shopper_segments
), long AS (
    UNPIVOT t ON Age, Income, SpendingScore, Savings INTO NAME "column" VALUE v
), names AS (
    SELECT * FROM (VALUES ('Age', 1), ('Income', 2), ('SpendingScore', 3), ('Savings', 4)) x("column", pos)
)
"""

NUMERIC_SUMMARY_SQL = _SEG_LONG + """
, st AS (
    SELECT "column", COUNT(*) AS n, SUM(v) AS s, AVG(v) AS mean, VAR_SAMP(v) AS variance,
           STDDEV_SAMP(v) AS std, MIN(v) AS mn, MAX(v) AS mx,
           quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
           skewness(v) AS skewness, kurtosis(v) AS kurtosis,
           COUNT(*) FILTER (WHERE v = 0) AS n_zeros, COUNT(*) FILTER (WHERE v < 0) AS n_negative,
           COUNT(*) FILTER (WHERE isinf(v)) AS n_infinite
    FROM long GROUP BY 1
), mad AS (
    SELECT l."column", quantile_cont(abs(l.v - st.p50), 0.5) AS mad
    FROM long l JOIN st USING ("column") GROUP BY 1
)
SELECT names."column", st.n, (SELECT COUNT(*) FROM shopper_segments) - st.n AS n_missing,
       st.s AS sum, st.mean, st.variance, st.std, st.std / NULLIF(st.mean, 0) AS cv,
       st.mn AS min, st.mx AS max, st.mx - st.mn AS range, p05, p25, p50, p75, p95, p75 - p25 AS iqr,
       mad.mad, st.skewness, st.kurtosis, n_zeros, n_negative, n_infinite
FROM names JOIN st USING ("column") JOIN mad USING ("column")
ORDER BY names.pos
"""

EXTREME_VALUES_SQL = _SEG_LONG + """
, vc AS (SELECT "column", v AS value, COUNT(*) AS count FROM long GROUP BY 1, 2)
SELECT "column", side, CAST(rank AS INTEGER) AS rank, value, count FROM (
    SELECT "column", 'min' AS side, row_number() OVER (PARTITION BY "column" ORDER BY value) AS rank, value, count FROM vc
    UNION ALL
    SELECT "column", 'max' AS side, row_number() OVER (PARTITION BY "column" ORDER BY value DESC) AS rank, value, count FROM vc
) WHERE rank <= 10
"""

HISTOGRAMS_SQL = _SEG_LONG + """
, f AS (SELECT * FROM long WHERE NOT isinf(v)),
r AS (SELECT "column", MIN(v) AS lo, MAX(v) AS hi FROM f GROUP BY 1),
b AS (
    SELECT f."column", CASE WHEN r.hi = r.lo THEN 1
                ELSE least(50, CAST(floor((f.v - r.lo) / (r.hi - r.lo) * 50) AS INTEGER) + 1) END AS bin,
           COUNT(*) AS c
    FROM f JOIN r USING ("column") GROUP BY 1, 2
), bins AS (
    SELECT r."column", r.lo, r.hi, CAST(g.bin AS INTEGER) AS bin
    FROM r, LATERAL (SELECT unnest(range(1, CASE WHEN r.hi = r.lo THEN 2 ELSE 51 END)) AS bin) g
)
SELECT bins."column", bins.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * (hi - lo) / 50 END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + bins.bin * (hi - lo) / 50 END AS upper,
       COALESCE(b.c, 0) AS count
FROM bins LEFT JOIN b ON b."column" = bins."column" AND b.bin = bins.bin
JOIN names ON names."column" = bins."column"
ORDER BY names.pos, bins.bin
"""

SPEARMAN_CORRELATIONS_SQL = """
WITH t AS (
    SELECT CAST(Age AS DOUBLE) AS c1, CAST(Income AS DOUBLE) AS c2,
           CASE WHEN isnan(SpendingScore) THEN NULL ELSE SpendingScore END AS c3,
           CASE WHEN isnan(Savings) THEN NULL ELSE Savings END AS c4
    FROM shopper_segments
), pairs AS (
    SELECT 'Age' AS column_a, 'Income' AS column_b, c1 AS a, c2 AS b FROM t
    UNION ALL SELECT 'Age', 'SpendingScore', c1, c3 FROM t
    UNION ALL SELECT 'Age', 'Savings', c1, c4 FROM t
    UNION ALL SELECT 'Income', 'SpendingScore', c2, c3 FROM t
    UNION ALL SELECT 'Income', 'Savings', c2, c4 FROM t
    UNION ALL SELECT 'SpendingScore', 'Savings', c3, c4 FROM t
), ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
ranked AS (
    SELECT column_a, column_b,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY a)
             + (COUNT(*) OVER (PARTITION BY column_a, column_b, a) - 1) / 2.0 AS ra,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY b)
             + (COUNT(*) OVER (PARTITION BY column_a, column_b, b) - 1) / 2.0 AS rb
    FROM ok
)
SELECT column_a, column_b, COUNT(*) AS n_rows,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(ra) * stddev_samp(rb) > 0
            THEN covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END AS correlation
FROM ranked GROUP BY 1, 2
"""

NULL_CORRELATIONS_SQL = """
WITH t AS (
    SELECT CAST(Age IS NULL AS INTEGER) AS m1, CAST(Income IS NULL AS INTEGER) AS m2,
           CAST(SpendingScore IS NULL OR isnan(SpendingScore) AS INTEGER) AS m3,
           CAST(Savings IS NULL OR isnan(Savings) AS INTEGER) AS m4
    FROM shopper_segments
), pairs AS (
    SELECT 'Age' AS column_a, 'Income' AS column_b, m1 AS a, m2 AS b FROM t
    UNION ALL SELECT 'Age', 'SpendingScore', m1, m3 FROM t
    UNION ALL SELECT 'Age', 'Savings', m1, m4 FROM t
    UNION ALL SELECT 'Income', 'SpendingScore', m2, m3 FROM t
    UNION ALL SELECT 'Income', 'Savings', m2, m4 FROM t
    UNION ALL SELECT 'SpendingScore', 'Savings', m3, m4 FROM t
)
SELECT column_a, column_b,
       CASE WHEN var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS correlation
FROM pairs GROUP BY 1, 2
"""

DUPLICATE_ROWS_SQL = """
SELECT Age, Income, SpendingScore, Savings, COUNT(*) AS count
FROM shopper_segments GROUP BY ALL HAVING COUNT(*) > 1
ORDER BY count DESC, Age ASC NULLS FIRST, Income ASC NULLS FIRST, SpendingScore ASC NULLS FIRST,
         Savings ASC NULLS FIRST
LIMIT 10
"""

TABLE_OVERVIEW_SQL = """
WITH m AS (
    SELECT COUNT(*) AS n,
           SUM(CAST(customer_since IS NULL AS INTEGER) + CAST(orders_last_year IS NULL AS INTEGER)
               + CAST(avg_order_value IS NULL OR isnan(avg_order_value) AS INTEGER)
               + CAST(days_since_last_order IS NULL AS INTEGER) + CAST(support_tickets IS NULL AS INTEGER)
               + CAST(discount_share_pct IS NULL OR isnan(discount_share_pct) AS INTEGER)
               + CAST(preferred_channel IS NULL AS INTEGER) + CAST(home_district IS NULL AS INTEGER)
               + CAST(newsletter IS NULL AS INTEGER)
               + CAST(annual_spend IS NULL OR isnan(annual_spend) AS INTEGER)
               + CAST(churned IS NULL AS INTEGER)) AS miss
    FROM shopper_churn
), d AS (SELECT COUNT(*) AS dn FROM (SELECT DISTINCT * FROM shopper_churn))
SELECT n AS n_rows, CAST(11 AS INTEGER) AS n_columns, CAST(miss AS BIGINT) AS missing_cells,
       miss / (n * 11.0) AS missing_share, n - dn AS duplicate_rows, (n - dn) / n AS duplicate_share
FROM m, d
"""

MISSING_PATTERNS_SQL = """
WITH p AS (
    SELECT CAST(customer_since IS NULL AS INTEGER)::VARCHAR || CAST(orders_last_year IS NULL AS INTEGER)::VARCHAR
           || CAST(avg_order_value IS NULL OR isnan(avg_order_value) AS INTEGER)::VARCHAR
           || CAST(days_since_last_order IS NULL AS INTEGER)::VARCHAR || CAST(support_tickets IS NULL AS INTEGER)::VARCHAR
           || CAST(discount_share_pct IS NULL OR isnan(discount_share_pct) AS INTEGER)::VARCHAR
           || CAST(preferred_channel IS NULL AS INTEGER)::VARCHAR || CAST(home_district IS NULL AS INTEGER)::VARCHAR
           || CAST(newsletter IS NULL AS INTEGER)::VARCHAR
           || CAST(annual_spend IS NULL OR isnan(annual_spend) AS INTEGER)::VARCHAR
           || CAST(churned IS NULL AS INTEGER)::VARCHAR AS pattern
    FROM shopper_churn
)
SELECT pattern, CAST(length(pattern) - length(replace(pattern, '1', '')) AS INTEGER) AS n_missing_columns,
       COUNT(*) AS count
FROM p GROUP BY 1
"""

DATETIME_SUMMARY_SQL = """
SELECT 'order_date' AS "column", COUNT(order_date) AS n_present, COUNT(*) - COUNT(order_date) AS n_missing,
       MIN(order_date) AS earliest, MAX(order_date) AS latest,
       (epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) / 1e6 / 86400.0 AS span_days
FROM shop_orders
UNION ALL
SELECT 'ingested_at', COUNT(ingested_at), COUNT(*) - COUNT(ingested_at), MIN(ingested_at), MAX(ingested_at),
       (epoch_us(MAX(ingested_at)) - epoch_us(MIN(ingested_at))) / 1e6 / 86400.0
FROM shop_orders
"""

SAMPLE_ROWS_SQL = """
SELECT * FROM (
    SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, customer_id,
           order_date, ingested_at FROM shop_orders
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'tail' AS side, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, customer_id,
           order_date, ingested_at FROM shop_orders
) WHERE rank <= 10
"""

TEXT_SUMMARY_SQL = """
SELECT COUNT(review_text) AS n_present,
       COUNT(*) FILTER (WHERE regexp_matches(review_text, '^\\s*$')) AS n_empty,
       CAST(MIN(length(review_text)) AS INTEGER) AS min_length,
       CAST(MAX(length(review_text)) AS INTEGER) AS max_length,
       AVG(length(review_text)) AS mean_length,
       quantile_cont(length(review_text), 0.5) AS median_length
FROM reviews
"""

CRAMERS_V_SQL = """
WITH pairs AS (
    SELECT 'preferred_channel' AS column_a, 'home_district' AS column_b, preferred_channel AS a, home_district AS b FROM shopper_churn
    UNION ALL SELECT 'preferred_channel', 'newsletter', preferred_channel, newsletter FROM shopper_churn
    UNION ALL SELECT 'preferred_channel', 'churned', preferred_channel, CAST(churned AS VARCHAR) FROM shopper_churn
    UNION ALL SELECT 'home_district', 'newsletter', home_district, newsletter FROM shopper_churn
    UNION ALL SELECT 'home_district', 'churned', home_district, CAST(churned AS VARCHAR) FROM shopper_churn
    UNION ALL SELECT 'newsletter', 'churned', newsletter, CAST(churned AS VARCHAR) FROM shopper_churn
), ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
cells AS (SELECT column_a, column_b, a, b, COUNT(*) AS o FROM ok GROUP BY ALL),
rt AS (SELECT column_a, column_b, a, SUM(o) AS ra FROM cells GROUP BY ALL),
ct AS (SELECT column_a, column_b, b, SUM(o) AS cb FROM cells GROUP BY ALL),
s AS (
    SELECT c.column_a, c.column_b, SUM(o * o / (ra * cb)) AS s, SUM(o) AS n,
           COUNT(DISTINCT c.a) AS r, COUNT(DISTINCT c.b) AS k
    FROM cells c JOIN rt USING (column_a, column_b, a) JOIN ct USING (column_a, column_b, b)
    GROUP BY 1, 2
)
SELECT column_a, column_b, CAST(n AS BIGINT) AS n_rows,
       CASE WHEN least(r, k) >= 2 THEN sqrt(greatest(n * (s - 1), 0) / (n * (least(r, k) - 1))) END AS cramers_v
FROM s
"""

INTERACTIONS_SQL = """
WITH t AS (
    SELECT CAST(Age AS DOUBLE) AS c1, CAST(Income AS DOUBLE) AS c2,
           CASE WHEN isnan(SpendingScore) THEN NULL ELSE SpendingScore END AS c3,
           CASE WHEN isnan(Savings) THEN NULL ELSE Savings END AS c4
    FROM shopper_segments
), pairs AS (
    SELECT 'Age' AS column_x, 'Income' AS column_y, c1 AS a, c2 AS b FROM t
    UNION ALL SELECT 'Age', 'SpendingScore', c1, c3 FROM t
    UNION ALL SELECT 'Age', 'Savings', c1, c4 FROM t
    UNION ALL SELECT 'Income', 'SpendingScore', c2, c3 FROM t
    UNION ALL SELECT 'Income', 'Savings', c2, c4 FROM t
    UNION ALL SELECT 'SpendingScore', 'Savings', c3, c4 FROM t
), ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND NOT isinf(a) AND NOT isinf(b)),
r AS (SELECT column_x, column_y, MIN(a) AS alo, MAX(a) AS ahi, MIN(b) AS blo, MAX(b) AS bhi FROM ok GROUP BY 1, 2)
SELECT column_x, column_y,
       CASE WHEN ahi = alo THEN 1 ELSE least(20, CAST(floor((a - alo) / (ahi - alo) * 20) AS INTEGER) + 1) END AS bin_x,
       CASE WHEN bhi = blo THEN 1 ELSE least(20, CAST(floor((b - blo) / (bhi - blo) * 20) AS INTEGER) + 1) END AS bin_y,
       COUNT(*) AS count
FROM ok JOIN r USING (column_x, column_y)
GROUP BY ALL
"""
