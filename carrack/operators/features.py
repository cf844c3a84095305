"""Regression features: covariate detection, lagged Spearman selection,
covariate values, target encodings and the feature vectors of the
correction model.

Scale notes.  Spearman's coefficient needs average ranks over all pairs of a
(reporter, column, lag) set.  Covariates such as prices are the same for all
series of a month, so their values come in few combinations.  Rows are
therefore not repeated for every column: targets are counted once per lag and
combination and sorted once, with one running count for all columns that have a value in
the same combinations, and the columns are told apart afterwards, on one row per combination.  A target
value that most rows share (zero, say) is one counted row per combination, so no
task holds all of its pairs.  Ranks come from counts: values are split into ranges
by a monotone log-scale bucket, bucket totals give each range's offset, and a
window inside each (set, bucket) gives the position within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carrack.functions import arrays as A
from carrack.operators import panel as pn
from carrack.operators.joins import BROADCAST_MAX_ROWS, join_small
from carrack.operators.settings import DEFAULTS
from carrack.session import scratch_path
from carrack.sources.sinks import saved_table

SERIES = pn.SERIES
BASE_FEATURES = ["month", "is_jan", "is_dec", "enc_prod", "enc_cntry", "enc_flow", "season_factor",
                 "lag_1", "lag_2", "lag_3", "lag_6", "lag_12"]
TARGET_LAGS = (1, 2, 3, 6, 12)
MIN_PAIRS = 10
RANK_BUCKETS = 1024


def covariate_candidates(panel: DataFrame) -> list[str]:
    """Columns that may serve as lagged regressors: everything except the
    series keys, the month and the target."""
    skip = set(SERIES) | {"month_id", "trade_value", "month_num"}
    return [c for c in panel.columns if c not in skip]


def covariate_detection(panel: DataFrame) -> DataFrame:
    """Candidate columns holding at least one numeric value, with their count
    of non-null numeric values over the whole panel (one aggregate pass)."""
    cands = covariate_candidates(panel)
    if not cands:
        return panel.sparkSession.createDataFrame([], "column_name string, n_values bigint")
    numbers = {f.name for f in panel.schema if isinstance(f.dataType, NumericType)}
    counts = panel.agg(*[F.count(c if c in numbers else F.col(c).cast("string").try_cast("double")).alias(c) for c in cands])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_values")) for c in cands
    ])).alias("e")).select("e.*")
    return stacked.where(F.col("n_values") > 0)


def finite(value) -> F.Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def covariate_combinations(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The combinations of covariate values in ``rows`` (with their key ``combo``), as three tables:
    (combo, column_name, x) for every finite value; (column_name, shared), where columns that have values in the
    same combinations share a key; and (combo, shared), the combinations that belong to each such key."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    values = (rows.select("combo", *columns).dropDuplicates(["combo"]).select("combo", F.inline(entries))
              .where(finite("x")).withColumn("x", F.col("x") + 0.0))  # -0.0 and 0.0 tie
    values = saved_table(values, scratch_path(rows.sparkSession, "covariate-values"))
    shared = values.groupBy("column_name").agg(F.xxhash64(F.sort_array(F.collect_set("combo"))).alias("shared"))
    return values, shared, values.join(shared, "column_name").select("combo", "shared").distinct()


def with_average_rank(counted: DataFrame, group: list[str], value: str, counts: dict[str, str] | None = None) -> DataFrame:
    """``counted`` with the average rank ``r_<value>`` of each row's value within its
    group, where a row stands for ``c`` equal ones (tied values share the mean of
    their positions).  The rows are dealt out and sorted once, by value range.

    ``counts`` names further ways to count the rows, each with the column for its rank: a row that counts 0
    in one of them takes no place in that ranking."""
    counts = counts or {"c": f"r_{value}"}
    v = F.col(value)
    bucket = F.floor(F.signum(v) * F.log1p(F.abs(v)) * (RANK_BUCKETS / 64.0)).cast("long")
    # Sorting compares the first column fastest, so one that tells the ranges apart leads.
    counted = counted.withColumn("bucket", bucket).withColumn("range", F.xxhash64(*group, "bucket"))
    keys = ["range", *group, "bucket"]
    per_bucket = counted.groupBy(*keys).agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    wb = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, *[F.coalesce(F.sum(f"all_{c}").over(wb), F.lit(0)).alias(f"before_{c}") for c in counts])
    up_to = Window.partitionBy(*keys).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = Window.partitionBy(*keys, value)
    placed = (counted.withColumns({f"up_to_{c}": F.sum(c).over(up_to) for c in counts})
              .withColumns({f"tied_{c}": F.sum(c).over(tied) for c in counts}).join(offsets, keys))
    ranks = [(F.col(f"before_{c}") + F.col(f"up_to_{c}") - (F.col(f"tied_{c}") - 1) / 2.0).alias(rank)
             for c, rank in counts.items()]
    return placed.select(*[c for c in counted.columns if c not in ("range", "bucket")], *ranks)


def average_ranks(counted: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group, value, rank): the average rank of each distinct value within its group; see ``with_average_rank``."""
    return with_average_rank(counted, group, value).select(*group, value, f"r_{value}").distinct()


def ranks_by_combination(counted: DataFrame, sets: list[int]) -> DataFrame:
    """What the correlation needs of the targets' ranks, per reporter, lag, set of combinations and combination.

    ``counted`` holds targets ``y`` with one count ``c0``, ``c1``, ... for each of the ``sets``, 0 outside the set."""
    if not sets:
        return counted.sparkSession.createDataFrame(
            [], "reporter string, lag int, combo long, shared long, c long, sum_y double, yy double, least_y double, most_y double")
    ranked = with_average_rank(counted, ["reporter", "lag"], "y", {f"c{k}": f"r{k}" for k in range(len(sets))})
    sums = []
    for k, key in enumerate(sets):
        c, r = F.col(f"c{k}"), F.col(f"r{k}")
        sums.append(F.struct(F.lit(key).cast("long").alias("shared"), F.sum(c).alias("c"), F.sum(c * r).alias("sum_y"),
                             F.sum(c * r * r).alias("yy"), F.min(F.when(c > 0, r)).alias("least_y"),
                             F.max(F.when(c > 0, r)).alias("most_y")))
    return (ranked.groupBy("reporter", "lag", "combo").agg(F.array(*sums).alias("sums"))
            .select("reporter", "lag", "combo", F.inline("sums")).where("c > 0"))


def spearman_selection(rows: DataFrame, columns: list[str], lags=DEFAULTS.covariate_lags, top_k: int = DEFAULTS.top_k,
                       min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Top ``top_k`` (column, lag) per reporter by |Spearman rho| between the target at history row i and the
    column at row i - lag, over the finite pairs of all series; sets with fewer than ``min_pairs`` pairs or a
    constant side are skipped."""
    if not columns:
        return rows.sparkSession.createDataFrame(
            [], "reporter string, rank int, column_name string, lag int, rho double, n_pairs bigint")
    keyed = rows.withColumn("combo", F.xxhash64(*[F.col(c).cast("double") for c in columns]))
    values, shared, members = covariate_combinations(keyed, columns)

    history = Window.partitionBy(*SERIES).orderBy("month_id")
    entries = F.array(*[F.struct(F.lit(lag).alias("lag"), F.lag("combo", lag).over(history).alias("combo")) for lag in lags])
    targets = keyed.select("reporter", (F.col("trade_value") + 0.0).alias("y"), entries.alias("lagged"))
    met = targets.where(finite("y")).select("reporter", "y", F.inline("lagged")).where("combo is not null")
    # The rows are sorted once for all sets of combinations: each set has its own count column, at most one per covariate.
    sets = [r.shared for r in shared.select("shared").distinct().orderBy("shared").collect()]
    held = members.groupBy("combo").agg(F.collect_set("shared").alias("held"))
    in_set = [F.when(F.array_contains("held", key), F.col("c")).otherwise(0).alias(f"c{k}") for k, key in enumerate(sets)]
    counted = saved_table(met.groupBy("reporter", "lag", "combo", "y").agg(F.count(F.lit(1)).alias("c"))
                          .join(held, "combo").select("reporter", "lag", "combo", "y", *in_set),
                          scratch_path(rows.sparkSession, "target-counts"))
    by_combo = ranks_by_combination(counted, sets)

    g = ["reporter", "column_name", "lag"]
    by_value = by_combo.join(shared, "shared").join(values, ["combo", "column_name"]).groupBy(*g, "x").agg(
        F.sum("c").alias("c"), F.sum("sum_y").alias("sum_y"), F.sum("yy").alias("yy"),
        F.min("least_y").alias("least_y"), F.max("most_y").alias("most_y"))
    sums = with_average_rank(by_value, g, "x").groupBy(*g).agg(
        F.sum("c").alias("n_pairs"), F.sum(F.col("r_x") * F.col("sum_y")).alias("xy"),
        F.sum(F.col("c") * F.col("r_x") * F.col("r_x")).alias("xx"), F.sum("yy").alias("yy"),
        ((F.min("r_x") < F.max("r_x")) & (F.min("least_y") < F.max("most_y"))).alias("both_vary"))
    # ranks add up to n (n + 1) / 2 on either side, ties or not
    n = F.col("n_pairs")
    around = lambda name: F.col(name) - n * (n + 1.0) * (n + 1.0) / 4.0
    stats = sums.where("both_vary")
    rho = around("xy") / F.sqrt(around("xx") * around("yy"))
    scored = stats.withColumn("rho", rho).where((F.col("n_pairs") >= min_pairs) & F.col("rho").isNotNull())
    w = Window.partitionBy("reporter").orderBy(F.desc(F.round(F.abs("rho"), 12)),
                                               F.asc("column_name"), F.asc("lag"))
    return (scored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_k)
            .select("reporter", "rank", "column_name", F.col("lag").cast("int").alias("lag"),
                    "rho", "n_pairs"))


def feature_name(column: str, lag: int) -> str:
    return f"exog_lag_{column}_L{lag}"


def covariate_values(hist: DataFrame, pairs: list[tuple[str, int]]) -> DataFrame:
    """Per series, an array of (feature_name, value) for the given (column,
    lag) pairs: the column at row n-lag+1 when present and non-null, else
    the history's last non-null value, else 0."""
    entries = []
    for col, lag in pairs:
        arr = F.col(col)
        exact = F.when(F.col("n") >= lag, A.from_end(arr, lag))
        fallback = A.last(A.non_null(arr))
        entries.append(F.struct(F.lit(feature_name(col, lag)).alias("feature_name"),
                                F.coalesce(exact, fallback, F.lit(0.0)).alias("value")))
    arr = F.array(*entries) if entries else F.array().cast("array<struct<feature_name:string,value:double>>")
    return hist.withColumn("_exog", arr)


def selected_pairs(selection: DataFrame) -> list[tuple[str, int]]:
    """Union over reporters of the selected (column, lag) pairs: at most
    ``top_k`` per reporter, so only a handful of rows reach the driver."""
    rows = selection.select("column_name", "lag").distinct().collect()
    return sorted((r.column_name, int(r.lag)) for r in rows)


def exog_map(hist_with_values: DataFrame, selection: DataFrame, zero_repeated: bool = False) -> DataFrame:
    """Attach ``exog``: the reporter's selected features in selection-rank
    order, as a name -> value map.  With ``zero_repeated`` the features of a column
    selected at several lags are 0."""
    lags = F.count(F.lit(1)).over(Window.partitionBy("reporter", "column_name"))
    sel = selection.select("reporter", "rank",
                           F.concat(F.lit("exog_lag_"), "column_name", F.lit("_L"),
                                    F.col("lag").cast("string")).alias("feature_name"),
                           ((lags > 1) & F.lit(zero_repeated)).alias("zero"))
    per_reporter = sel.groupBy("reporter").agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature_name", "zero"))).alias("_sel"))
    joined = join_small(hist_with_values, per_reporter, "reporter", "left")
    lookup = F.map_from_entries(F.col("_exog"))
    ordered = F.transform(F.coalesce(F.col("_sel"), F.array().cast("array<struct<rank:int,feature_name:string,zero:boolean>>")),
                          lambda e: F.struct(e["feature_name"].alias("key"),
                                             F.when(e["zero"], 0.0).otherwise(
                                                 F.coalesce(F.element_at(lookup, e["feature_name"]), F.lit(0.0)))
                                             .alias("value")))
    return joined.withColumn("exog", F.map_from_entries(ordered)).drop("_sel", "_exog")


def with_encodings(df: DataFrame, encoding: DataFrame) -> DataFrame:
    """Mean training value of each row's product, partner and flow; an unseen key gets the reporter's global mean.

    ``encoding`` is a saved table, so measuring it once decides for all four joins whether its parts are broadcast."""
    hint = F.broadcast if encoding.count() <= BROADCAST_MAX_ROWS else lambda part: part
    out = df
    for level, key, name in (("product", "product_id_hs4", "enc_prod"), ("country", "country_id", "enc_cntry"),
                             ("flow", "trade_flow_name", "enc_flow")):
        part = encoding.where(F.col("level") == level)
        out = out.join(hint(part.select("reporter", F.col("level_value").alias(key), F.col("mean_value").alias(name))),
                       ["reporter", key], "left")
    overall = encoding.where(F.col("level") == "global").select("reporter", F.col("mean_value").alias("enc_global"))
    return (out.join(hint(overall), "reporter", "left")
            .withColumns({name: F.coalesce(name, "enc_global") for name in ("enc_prod", "enc_cntry", "enc_flow")})
            .drop("enc_global"))


def target_lags() -> F.Column:
    """The last values of a history at the lags that serve as features; a missing one is 0."""
    return F.struct(*[F.coalesce(F.when(F.col("n") >= L, A.from_end("values", L)), F.lit(0.0)).alias(f"lag_{L}")
                      for L in TARGET_LAGS])


def base_feature_columns(df: DataFrame, lags: F.Column) -> DataFrame:
    """Calendar and seasonal features from ``factors`` and the target calendar month ``tm``, and the target's
    ``lags`` (see ``target_lags``)."""
    tm = F.col("tm")
    return df.select(
        "*",
        tm.cast("double").alias("month"),
        F.when(tm == 1, 1.0).otherwise(0.0).alias("is_jan"),
        F.when(tm == 12, 1.0).otherwise(0.0).alias("is_dec"),
        F.element_at(F.col("factors"), tm).alias("season_factor"),
        *[lags[f"lag_{L}"].alias(f"lag_{L}") for L in TARGET_LAGS])
