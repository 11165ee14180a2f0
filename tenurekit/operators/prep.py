"""Model preparation: split, feature screening and selection, and transforms.

Statistics are computed by distributed aggregates whose results are bounded by
the number of columns (moments, Gram matrices, contingency tables), never by
the number of rows.  Only those small results reach the driver, for example to
find connected components of the correlation graph or to fit PCA.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurekit.functions.categories import MODEL_PAY_METHODS, bucket_city, keep_categories

KEY = "msno"
LABEL_COLUMNS = ("my_is_churn", "is_churn")


def hash_split(members: DataFrame, seed: int, fraction: float, key: str = KEY) -> DataFrame:
    """Assign each member to 'train' or 'test' from the MD5 of ``seed || key``.

    The first 8 hex digits read as an unsigned integer ``h``; ``h / 2^32 < fraction``
    is training.  The result depends only on the id, not on row order or
    partitioning, and is the same within every class, so the split is
    stratified in expectation.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.col(key)))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    split = F.when(h / F.lit(float(2**32)) < fraction, F.lit("train")).otherwise(F.lit("test"))
    return members.withColumn("split", split)


def activity_cohorts(wide: DataFrame) -> DataFrame:
    """Expired non-auto-renewing members split by listening in the last week."""
    base = wide.where(F.col("has_expired") & (F.col("auto_renew_mode") == F.lit(False)))
    online, total = F.col("last1WeekOnLine"), F.col("w1_mtotal")
    cohort = (
        F.when((online > 0) & (total > 0), F.lit("has_record"))
        .when((online == 0) & (total == 0), F.lit("no_record"))
    )
    return base.select(KEY, cohort.alias("cohort"))


def numeric_columns(df: DataFrame, exclude=LABEL_COLUMNS) -> list[str]:
    """Int and double columns, labels excluded (booleans are not numeric)."""
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


# ---------------------------------------------------------------- correlation


def _moment_schema():
    return T.StructType(
        [T.StructField(n, T.IntegerType()) for n in ("i", "j")]
        + [T.StructField(n, T.DoubleType()) for n in ("n", "sa", "sb", "saa", "sbb", "sab")]
    )


def pairwise_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sums for the Pearson correlation of every column pair over rows where both
    are present: ``(i, j, n, sa, sb, saa, sbb, sab)`` for ``i < j``.

    Each task turns its Arrow batches into one masked Gram matrix with NumPy;
    Spark then sums the per-task matrices by pair.  Values are shifted by the
    column means first, which keeps the sums well conditioned.
    """
    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([0.0 if means[i] is None else float(means[i]) for i in range(k)])
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    iu, ju = np.triu_indices(k, 1)

    def moments(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            present = ~np.isnan(x)
            m = present.astype(float)
            xz = np.where(present, x, 0.0)
            parts = (m.T @ m, xz.T @ m, (xz * xz).T @ m, xz.T @ xz)
            acc = parts if acc is None else tuple(a + p for a, p in zip(acc, parts))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        yield pd.DataFrame(
            {
                "i": iu.astype("int32"),
                "j": ju.astype("int32"),
                "n": n[iu, ju],
                "sa": sx[iu, ju],
                "sb": sx[ju, iu],
                "saa": sxx[iu, ju],
                "sbb": sxx[ju, iu],
                "sab": sxy[iu, ju],
            }
        )

    parts = data.mapInPandas(moments, _moment_schema())
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson ``r`` of every unordered column pair, ``col_a < col_b`` by name.

    Null when fewer than 2 rows have both values or either is constant on them.
    """
    cols = sorted(cols)
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "idx int, name string")
    mom = pairwise_moments(df, cols)
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    va = n * F.col("saa") - sa * sa
    vb = n * F.col("sbb") - sb * sb
    cov = n * F.col("sab") - sa * sb
    # least/greatest skip nulls, so clamp inside the defined branch only.
    defined = (n >= 2) & (va > 1e-13 * n * F.col("saa")) & (vb > 1e-13 * n * F.col("sbb"))  # relative, as rounding is
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb))))
    a = names.select(F.col("idx").alias("i"), F.col("name").alias("col_a"))
    b = names.select(F.col("idx").alias("j"), F.col("name").alias("col_b"))
    return mom.join(a, "i").join(b, "j").select("col_a", "col_b", F.when(r.isNotNull(), r).alias("r"))


def connected_groups(columns: list[str], edges: list[tuple[str, str]]) -> list[tuple[str, str, bool]]:
    """``(column, group_id, isolated)`` where group_id is the smallest name of the
    column's connected component.  Runs on the small edge list only."""
    parent = {c: c for c in columns}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    linked = set()
    for a, b in edges:
        linked.update((a, b))
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [(c, find(c), c not in linked) for c in sorted(columns)]


def correlated_groups(pairs: DataFrame, columns: list[str], threshold: float = 0.7) -> DataFrame:
    """Columns grouped by edges ``|r| >= threshold``; null ``r`` is no edge."""
    edges = [
        (row.col_a, row.col_b)
        for row in pairs.where(F.abs(F.col("r")) >= threshold).select("col_a", "col_b").collect()
    ]
    rows = connected_groups(columns, edges)
    return pairs.sparkSession.createDataFrame(rows, "column_name string, group_id string, isolated boolean")


def pick_per_group(columns: list[str], edges: list[tuple[str, str]], prefer: list[str]) -> list[str]:
    """One column per connected component: the first in ``prefer`` order."""
    rank = {c: i for i, c in enumerate(prefer)}
    groups = {}
    for col, gid, _ in connected_groups(columns, edges):
        groups.setdefault(gid, []).append(col)
    return sorted((min(members, key=lambda c: rank.get(c, len(rank))) for members in groups.values()), key=lambda c: rank.get(c, len(rank)))


def strong_edges(df: DataFrame, cols: list[str], threshold: float) -> list[tuple[str, str]]:
    if len(cols) < 2:
        return []
    pairs = correlation_pairs(df, cols)
    return [(r.col_a, r.col_b) for r in pairs.where(F.abs(F.col("r")) >= threshold).collect()]


def column_families(cols: list[str], horizons=(1, 2, 4, 6, 9, 12)) -> dict[str, list[str]]:
    """Seven families: each usage horizon, and everything else (member and transaction)."""
    families = {"transaction": []}
    for n in horizons:
        families[f"w{n}"] = []
    for c in cols:
        for n in horizons:
            if c.startswith(f"w{n}_") or c == f"last{n}WeekOnLine":
                families[f"w{n}"].append(c)
                break
        else:
            families["transaction"].append(c)
    return families


def select_uncorrelated(train: DataFrame, cols: list[str], threshold: float = 0.7, usage_col: str = "last12WeekOnLine") -> list[str]:
    """Keep one column per correlated group, first within each family, then across
    the survivors of all families.  Correlations are measured on training rows
    with listening activity; the preferred column is the earliest in ``cols``."""
    active = train.where(F.col(usage_col) > 0) if usage_col in train.columns else train
    survivors = []
    for fam_cols in column_families(cols).values():
        if fam_cols:
            survivors += pick_per_group(fam_cols, strong_edges(active, fam_cols, threshold), cols)
    survivors = [c for c in cols if c in set(survivors)]
    return pick_per_group(survivors, strong_edges(active, survivors, threshold), cols)


# ---------------------------------------------------------------- screening


def screen_columns(train: DataFrame, cols: list[str], max_null: float = 0.5, max_mode_share: float = 0.95) -> DataFrame:
    """Null share and share of the most frequent value per column on training rows.

    One unpivot to ``(column, value)`` and one aggregate count every value of
    every column; partial aggregation keeps the shuffle to distinct values.
    """
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("mode_rows"),
    )
    null_share = F.col("nulls") / F.col("rows")
    mode_share = F.col("mode_rows") / (F.col("rows") - F.col("nulls"))
    return per.select(
        "column_name",
        null_share.alias("null_share"),
        F.when(F.col("rows") > F.col("nulls"), mode_share).alias("mode_share"),
    ).withColumn(
        "dropped",
        (F.col("null_share") > max_null) | F.coalesce(F.col("mode_share") > max_mode_share, F.lit(True)),
    )


NULL_LEVEL = "null"


def _level(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_LEVEL))


def cramers_v(train: DataFrame, cols: list[str]) -> DataFrame:
    """Cramér's V of every unordered pair of categorical columns, null a level.

    All pairs' contingency tables come from one aggregate over
    ``(pair, a level, b level)``; Pearson's chi-square uses
    ``sum(o^2 / e) - n`` so only non-empty cells are needed.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    cells = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _level(a).alias("va"), _level(b).alias("vb")) for a, b in pairs])
        ).alias("c")
    ).select("c.*")
    table = cells.groupBy("col_a", "col_b", "va", "vb").agg(F.count(F.lit(1)).alias("o"))
    table = table.select(
        "*",
        F.sum("o").over(Window.partitionBy("col_a", "col_b", "va")).alias("row_total"),
        F.sum("o").over(Window.partitionBy("col_a", "col_b", "vb")).alias("col_total"),
        F.sum("o").over(Window.partitionBy("col_a", "col_b")).alias("n"),
    )
    per = table.groupBy("col_a", "col_b").agg(
        (F.sum(F.col("o") * F.col("o") * F.col("n") / (F.col("row_total") * F.col("col_total"))) - F.first("n")).alias("chi2"),
        F.first("n").alias("n"),
        F.least(F.count_distinct("va"), F.count_distinct("vb")).alias("k"),
    )
    v = F.when(F.col("k") > 1, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * (F.col("k") - 1))))
    return per.select("col_a", "col_b", v.alias("v"))


# ---------------------------------------------------------------- transforms


def model_categories(wide: DataFrame) -> DataFrame:
    return wide.select(
        KEY,
        bucket_city("city").alias("city"),
        keep_categories("last_pay_method", MODEL_PAY_METHODS).alias("last_pay_method"),
        keep_categories("pay_method_mode", MODEL_PAY_METHODS).alias("pay_method_mode"),
    )


SKEWED_COLUMNS = ["total_gap_len", "actual_paid_sum", "list_price_sum", "w12_mtotal", "w12_msecs"]


def skew_transforms(wide: DataFrame, cols=SKEWED_COLUMNS) -> DataFrame:
    """``{x}_sqrt`` (null for negative) and ``{x}_log`` base 10 (null unless positive)."""
    out = [KEY]
    for c in cols:
        x = F.col(c).cast("double")
        out.append(F.when(x >= 0, F.sqrt(x)).alias(f"{c}_sqrt"))
        out.append(F.when(x > 0, F.log10(x)).alias(f"{c}_log"))
    return wide.select(*out)


def log_shift(wide: DataFrame, count_offset: float = 1.0, share_offset: float = 0.01, exclude=("days_since_init_regist", "age")) -> DataFrame:
    """Long form ``(msno, column_name, value)``: ``ln(x + 1)`` for int columns and
    ``ln(x + 0.01)`` for double columns; null unless the argument is positive."""
    items = []
    for f in wide.schema.fields:
        if f.name in exclude or f.name in LABEL_COLUMNS or f.name == KEY:
            continue
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            offset = count_offset
        elif isinstance(f.dataType, T.DoubleType):
            offset = share_offset
        else:
            continue
        arg = F.col(f.name).cast("double") + F.lit(offset)
        items.append(F.struct(F.lit(f"{f.name}_ln").alias("column_name"), F.when(arg > 0, F.log(arg)).alias("value")))
    return wide.select(KEY, F.explode(F.array(*items)).alias("kv")).select(KEY, "kv.column_name", "kv.value")


def training_moments(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each column on the training rows (one aggregate)."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardize(rows: DataFrame, moments: dict, keep=(KEY, "split")) -> DataFrame:
    """Long form ``(msno, split, column_name, z)`` with the given training moments."""
    items = []
    for c, (m, s) in moments.items():
        if m is None or s is None or s == 0 or not math.isfinite(s):
            z = F.lit(None).cast("double")
        else:
            z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        items.append(F.struct(F.lit(c).alias("column_name"), z.alias("z")))
    return rows.select(*keep, F.explode(F.array(*items)).alias("kv")).select(*keep, "kv.column_name", "kv.z")


def standardize_wide(rows: DataFrame, moments: dict) -> DataFrame:
    """Replace each column by its z-score, keeping the table wide."""
    out = []
    for c in rows.columns:
        if c in moments:
            m, s = moments[c]
            if m is None or s is None or s == 0:
                out.append(F.lit(None).cast("double").alias(c))
            else:
                out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


#: Shares that the members are dealt into when they meet the levels of each column.
LEVEL_SHARES = 256


def one_hot_levels(rows: DataFrame, cols: list[str], train_filter) -> DataFrame:
    """Indicators per (member, column, training level), null a level 'null'.

    Levels come from training rows; each member's long ``(column, value)`` rows
    join the level table on the column, so a test value unseen in training gives 0
    for every level.  Members are dealt into shares, each with its own copy of the
    levels, because the few column names alone would fill only a few tasks.
    """
    share = F.pmod(F.xxhash64(KEY), F.lit(LEVEL_SHARES)).cast("int")
    long = rows.select(
        KEY,
        "split",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _level(c).alias("value")) for c in cols])).alias("kv"),
    ).select(KEY, "split", "kv.*")
    levels = long.where(train_filter).select("column_name", F.col("value").alias("level")).distinct()
    levels = levels.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LEVEL_SHARES - 1))))
    joined = long.withColumn("share", share).join(levels, ["column_name", "share"], "inner")
    return joined.select(
        KEY, "column_name", "level", (F.col("value") == F.col("level")).cast("int").alias("indicator")
    )


def usable_pca_columns(train: DataFrame, cols: list[str]) -> list[str]:
    """Columns with no null and non-zero variance on the training rows."""
    row = train.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.variance(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)],
    ).first()
    return [c for i, c in enumerate(cols) if row[f"n{i}"] == 0 and row[f"v{i}"] is not None and row[f"v{i}"] > 0]


def fit_pca(train: DataFrame, cols: list[str]):
    """Fit standardisation and PCA with one component per column on training rows.

    Returns ``(scaler_model, pca_model, assembler)``.
    """
    assembler = VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True).fit(assembler.transform(train))
    pca = PCA(k=len(cols), inputCol="_std", outputCol="_pcs").fit(scaler.transform(assembler.transform(train)))
    return assembler, scaler, pca


def pca_variance_table(spark, pca_model, threshold: float = 0.95) -> DataFrame:
    """Components with variance share, cumulative share and the kept flag."""
    shares = [float(v) for v in pca_model.explainedVariance.toArray()]
    rows, cum, kept_done = [], 0.0, False
    for i, s in enumerate(shares, start=1):
        cum += s
        rows.append((i, s, cum, not kept_done))
        if cum >= threshold - 1e-12:
            kept_done = True
    return spark.createDataFrame(rows, "component int, variance_share double, cumulative double, kept boolean")


def kept_components(pca_model, threshold: float = 0.95) -> int:
    cum = np.cumsum(pca_model.explainedVariance.toArray())
    hit = np.nonzero(cum >= threshold - 1e-12)[0]
    return int(hit[0] + 1) if len(hit) else len(cum)


def project(rows: DataFrame, assembler, scaler, pca_model, k: int, keep=(KEY, "split")) -> DataFrame:
    """Rows projected onto the first ``k`` components as ``pc1..pck``."""
    out = pca_model.transform(scaler.transform(assembler.transform(rows)))
    arr = vector_to_array("_pcs")
    return out.select(*keep, *[arr[i].alias(f"pc{i + 1}") for i in range(k)])
