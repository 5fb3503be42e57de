"""Cleaning and feature preparation for modelling.

Every fitted step learns its statistics from training rows only (one aggregation each) and
applies them as plain column expressions, so applying a fitted step to other rows never changes
it, and the fitted state can be written out as SQL (see :mod:`mercato.operators.pipeline`).

Random choices of the split and the folds come from a seeded hash of the row's values, never from partition layout: identical rows land on the same side, and the result is the
same however the input is ordered or partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import FLOAT_TYPES, NUMERIC_TYPES, col, is_missing, q

TASKS = ("regression", "classification", "clustering")

# Text values read as missing when cleaning (compared after trimming, case ignored).
MISSING_WORDS = ["", "na", "n/a", "nan", "null"]

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Every text that can be cast to a whole number, or to a double, matches these. A failed cast costs far more than a look
# at the text, so others aren't cast.
_MAYBE_WHOLE_RE = r"^[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*$"
_MAYBE_NUMBER_RE = r"^[\x00-\x20\x7f]*[+-]?(?!.*[0-9.][+-])([0-9.]|[iI][nN][fF]|[nN][aA][nN])"


# --------------------------------------------------------------------------------------------
# types and selection
# --------------------------------------------------------------------------------------------


def _clean_text(c):
    return F.when(~F.lower(F.trim(c)).isin(MISSING_WORDS), c)


def coercion_exprs(df: DataFrame) -> dict[str, str]:
    """Per column, the SQL that cleans and types it (see :func:`coerce_types`).

    One aggregation over the data decides each text column's type; the result is plain SQL text,
    so a saved preparation applies exactly the same decisions to new rows."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    checks = []
    for i, c in enumerate(strings):
        v = _clean_text(col(c))
        t = F.trim(v)
        present = v.isNotNull()
        checks += [F.count_if(present).alias(f"p{i}"),
                   F.count_if(present & ~(t.rlike(_MAYBE_WHOLE_RE) & t.try_cast("bigint").isNotNull())).alias(f"l{i}"),
                   F.count_if(present & ~(t.rlike(_MAYBE_NUMBER_RE) & t.try_cast("double").isNotNull())).alias(f"d{i}"),
                   F.count_if(present & ~(t.rlike(_DATE_RE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()))
                   .alias(f"t{i}")]
    stats = df.agg(*checks).first() if checks else None
    idx = {c: i for i, c in enumerate(strings)}
    words = ", ".join("'" + w + "'" for w in MISSING_WORDS)
    out = {}
    for f in df.schema.fields:
        name = q(f.name)
        if f.name in idx:
            i = idx[f.name]
            cleaned = f"CASE WHEN lower(trim({name})) IN ({words}) THEN NULL ELSE {name} END"
            if stats[f"p{i}"] > 0 and stats[f"l{i}"] == 0:
                out[f.name] = f"TRY_CAST(trim({cleaned}) AS BIGINT)"
            elif stats[f"p{i}"] > 0 and stats[f"d{i}"] == 0:
                out[f.name] = f"TRY_CAST(trim({cleaned}) AS DOUBLE)"
            elif stats[f"p{i}"] > 0 and stats[f"t{i}"] == 0:
                out[f.name] = f"try_to_date(trim({cleaned}), 'yyyy-MM-dd')"
            else:
                out[f.name] = cleaned
        elif isinstance(f.dataType, FLOAT_TYPES):
            out[f.name] = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
        else:
            out[f.name] = name
    return out


def coerce_types(df: DataFrame) -> DataFrame:
    """Missing-value words become null; text columns holding numbers or dates get proper types.

    A string column whose remaining values (trimmed) are all whole numbers becomes bigint, all
    numbers double, all yyyy-MM-dd dates date; other text is kept as stored. NaN in floating
    columns becomes null. One aggregation decides every column's type.
    """
    exprs = coercion_exprs(df)
    return df.select(*[F.expr(exprs[c]).alias(c) for c in df.columns])


def resolve_features(columns: list[str], task: str, features=None, target=None) -> tuple[list[str], str | None]:
    """Check a modelling choice and return ``(features, target)`` in table order.

    Defaults: all columns but the last, the last being the target; for clustering, all columns
    and no target. Fails on an unknown column, a target among the features, or a missing target.
    """
    if task not in TASKS:
        raise ValueError(f"task must be one of {TASKS}")
    if task == "clustering":
        if target is not None:
            raise ValueError("clustering takes no target")
        feats = list(features) if features is not None else list(columns)
    else:
        if target is None:
            if features is not None:
                raise ValueError(f"{task} needs a target")
            target = columns[-1]
        feats = list(features) if features is not None else [c for c in columns[:-1] if c != target]
        if target not in columns:
            raise ValueError(f"unknown target column {target!r}")
        if target in feats:
            raise ValueError(f"the target {target!r} cannot be a feature")
    unknown = [c for c in feats if c not in columns]
    if unknown:
        raise ValueError(f"unknown feature columns {unknown}")
    if not feats:
        raise ValueError("no feature columns selected")
    order = {c: i for i, c in enumerate(columns)}
    return sorted(dict.fromkeys(feats), key=order.get), target


def select_features(df: DataFrame, task: str, features=None, target=None) -> DataFrame:
    """The feature columns in table order, then the target; checked before any row is read."""
    feats, target = resolve_features(df.columns, task, features, target)
    return df.select(*[col(c) for c in feats + ([target] if target else [])])


# --------------------------------------------------------------------------------------------
# split and folds
# --------------------------------------------------------------------------------------------


def row_hash(df: DataFrame, seed: int, salt: str) -> F.Column:
    """A seeded 64-bit hash of the row's values (nulls and NaN included as values)."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *[col(c) for c in df.columns])


def _cuts(df: DataFrame, h: str, stratify: str | None, probs: list[float], accuracy: int):
    """Per class, the hash values at the given shares (Greenwald-Khanna, rank error n/accuracy)."""
    key = col(stratify) if stratify else F.lit(0)
    rows = (df.groupBy(key.alias("cls"))
            .agg(F.percentile_approx(h, probs, accuracy).alias("cuts")).collect())
    return {r["cls"]: list(r["cuts"]) for r in rows}


def train_test_split(df: DataFrame, train: float = 0.7, stratify: str | None = None, seed: int = 42,
                     accuracy: int = 100000) -> DataFrame:
    """Add ``split`` ('train' or 'test'): per class, rows whose seeded hash lies below the class's
    ``train`` quantile train. One sketch per class (bounded memory) sets the cut."""
    hashed = df.withColumn("_h", row_hash(df, seed, "split"))
    cuts = _cuts(hashed, "_h", stratify, [train], accuracy)
    key = col(stratify) if stratify else F.lit(0)
    cut = F.lit(None).cast("long")
    for cls, values in cuts.items():
        cond = key.isNull() if cls is None else key == F.lit(cls)
        cut = F.when(cond, F.lit(values[0])).otherwise(cut)
    return hashed.withColumn("split", F.when(F.col("_h") <= cut, "train").otherwise("test")).drop("_h")


def assign_folds(df: DataFrame, k: int = 10, stratify: str | None = None, seed: int = 42,
                 accuracy: int = 100000) -> DataFrame:
    """Add ``fold`` (1..k): per class, the seeded hash's k-quantiles cut the rows into k equal folds.

    The hash is salted differently from the split, so folds do not depend on it."""
    hashed = df.withColumn("_h", row_hash(df, seed, "fold"))
    probs = [j / k for j in range(1, k)]
    cuts = _cuts(hashed, "_h", stratify, probs, accuracy)
    key = col(stratify) if stratify else F.lit(0)
    fold = F.lit(None).cast("int")
    for cls, values in cuts.items():
        cond = key.isNull() if cls is None else key == F.lit(cls)
        above = sum([F.when(F.col("_h") > F.lit(v), 1).otherwise(0) for v in values], F.lit(1))
        fold = F.when(cond, above).otherwise(fold)
    return hashed.withColumn("fold", fold.cast("int")).drop("_h")


# --------------------------------------------------------------------------------------------
# imputation, dates, encodings
# --------------------------------------------------------------------------------------------


def fit_mean_imputer(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of the present (non-null, non-NaN) training values per column."""
    r = train.agg(*[F.avg(F.when(~is_missing(train, c), col(c).cast("double"))).alias(f"m{i}")
                    for i, c in enumerate(columns)]).first()
    return {c: r[f"m{i}"] for i, c in enumerate(columns)}


def mean_impute_exprs(df: DataFrame, fills: dict) -> dict:
    return {c: F.when(~is_missing(df, c), col(c).cast("double")).otherwise(
        F.lit(v).cast("double")).alias(c) for c, v in fills.items()}


def impute(train: DataFrame, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill missing numeric cells with the training mean; the columns become double."""
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    exprs = mean_impute_exprs(df, fit_mean_imputer(train, columns))
    return df.select(*[exprs.get(c, col(c)) for c in df.columns])


def fit_mode_imputer(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null training value per column; the smallest text on a tie.

    Value counts are combinable; the per-column top-1 is cut inside each task before the shuffle."""
    parts = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value")) for c in columns]
    counts = (train.select(F.explode(F.array(*parts)).alias("kv")).select("kv.column", "kv.value")
              .where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n")))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    rows = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).collect()
    found = {r["column"]: r["value"] for r in rows}
    return {c: found.get(c) for c in columns}


def impute_categories(train: DataFrame, df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls in categorical columns with the training mode."""
    modes = fit_mode_imputer(train, columns)
    return df.select(*[F.coalesce(col(c), F.lit(modes[c])).alias(c) if c in modes else col(c) for c in df.columns])


def parse_date(c):
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))


def expand_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each date column by ``<name>_day``, ``<name>_month`` and ``<name>_year`` (int, null
    where the date is missing or unreadable), appended after the other columns."""
    d = {c: (col(c) if isinstance(df.schema[c].dataType, T.DateType) else parse_date(col(c))) for c in columns}
    keep = [col(c) for c in df.columns if c not in columns]
    extra = []
    for c in columns:
        extra += [F.dayofmonth(d[c]).alias(f"{c}_day"), F.month(d[c]).alias(f"{c}_month"),
                  F.year(d[c]).alias(f"{c}_year")]
    return df.select(*keep, *extra)


def category_levels(train: DataFrame, column: str, limit: int | None = None) -> list[str] | None:
    """Sorted distinct non-null training levels (code-point order), or None when more than ``limit``."""
    levels = train.where(col(column).isNotNull()).select(col(column).cast("string").alias("v")).distinct()
    if limit is not None:
        head = levels.limit(limit + 1).collect()
        if len(head) > limit:
            return None
        return sorted(r[0] for r in head)
    return sorted(r[0] for r in levels.collect())


def encode_binary(c, levels: list[str]):
    """0 for the smaller of the training levels, 1 for the other; null where null or unseen."""
    code = F.when(c.cast("string") == F.lit(levels[0]), 0)
    return code.when(c.cast("string") == F.lit(levels[1]), 1) if len(levels) > 1 else code


def one_hot(c, levels: list[str]):
    """One 0/1 entry per level; null or unseen levels give all zeros."""
    return F.array(*[F.when(c.cast("string") == F.lit(lv), 1).otherwise(0) for lv in levels])


def encode_categories(train: DataFrame, df: DataFrame, binary: dict[str, str], one_hots: dict[str, str],
                      max_one_hot: int = 25) -> DataFrame:
    """Add encodings fitted on training levels: ``binary`` maps a two-level column to its 0/1
    code column; ``one_hots`` maps a column of at most ``max_one_hot`` levels to a prefix for
    ``<prefix>_levels`` (the training levels) and ``<prefix>_onehot`` (indicators)."""
    extra = []
    for c, name in binary.items():
        levels = category_levels(train, c, 2)
        if levels is None or len(levels) != 2:
            raise ValueError(f"column {c!r} does not have exactly two levels")
        extra.append(encode_binary(col(c), levels).alias(name))
    for c, prefix in one_hots.items():
        levels = category_levels(train, c, max_one_hot)
        if levels is None:
            raise ValueError(f"column {c!r} has more than {max_one_hot} levels")
        extra.append(F.array(*[F.lit(lv) for lv in levels]).cast("array<string>").alias(f"{prefix}_levels"))
        extra.append(one_hot(col(c), levels).alias(f"{prefix}_onehot"))
    return df.select("*", *extra)


def fit_target_encoder(train: DataFrame, feature: str, label: str, smoothing: float = 10.0):
    """Smoothed label mean per level: ``(n * mean + m * prior) / (n + m)`` over training rows with
    a label; returns ``(codes, prior)`` where ``codes`` is a small DataFrame ``(level, code)``."""
    labelled = train.where(col(label).isNotNull())
    prior = labelled.agg(F.avg(col(label).cast("double"))).first()[0]
    codes = (labelled.groupBy(col(feature).alias("level"))
             .agg(F.count("*").alias("n"), F.avg(col(label).cast("double")).alias("m"))
             .where(F.col("level").isNotNull())
             .select("level", ((F.col("n") * F.col("m") + F.lit(smoothing) * F.lit(prior))
                               / (F.col("n") + F.lit(smoothing))).alias("code")))
    return codes, prior


def target_encode(train: DataFrame, df: DataFrame, feature: str, label: str, name: str,
                  smoothing: float = 10.0) -> DataFrame:
    """Add ``name``: the feature's smoothed training label mean; null or unseen levels get the prior.

    The per-level table is joined, not collected."""
    codes, prior = fit_target_encoder(train, feature, label, smoothing)
    joined = df.join(codes, col(feature) == F.col("level"), "left")
    return joined.select(*[col(c) for c in df.columns],
                         F.coalesce(F.col("code"), F.lit(prior).cast("double")).alias(name))


def encode_labels(df: DataFrame, label: str, name: str = "label_index"):
    """Drop rows without a label and add ``name``: labels in code-point order mapped to 0..k-1.

    Returns ``(frame, levels)``; ``levels[i]`` maps an index back to its label exactly."""
    kept = df.where(col(label).isNotNull())
    levels = category_levels(kept, label)
    mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return kept.withColumn(name, mapping[col(label).cast("string")].cast("int")), levels


def decode_labels(index_col, levels: list[str]):
    """The label text for an index column."""
    return F.element_at(F.array(*[F.lit(lv) for lv in levels]), index_col.cast("int") + 1)


__all__ = ["coerce_types", "select_features", "resolve_features", "train_test_split", "assign_folds",
           "impute", "impute_categories", "expand_dates", "encode_categories", "target_encode",
           "encode_labels", "decode_labels", "fit_mean_imputer", "fit_mode_imputer", "q"]
