"""A/B test evaluation: exposure counts, conversion rates and significance.

Input is one row per exposure of a user to an arm.  Arm labels are
trimmed and lower-cased; rows whose label is then not one of the two arms
are ignored.  Exact repeated rows count once, and a user exposed to both
arms belongs to both.

Every statistic is derived from a handful of grouped aggregates (counts,
sums, sums of squares per arm; a 2x2 table), so the work is one scan with
partial aggregation whatever the number of exposures.  Distribution tails
come from Apache Commons Math through ``java_method`` on the aggregated
row.  Fisher's exact test sums hypergeometric probabilities over its
support, spread over tasks.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.dates import elapsed_days
from metricweave.functions.stats import chi2_upper_tail, log_gamma, student_t_critical, student_t_two_sided
from metricweave.operators.descriptive import histogram, kernel_density
from metricweave.operators.joins import keys_join
from metricweave.operators.quantiles import exact_quantiles
from metricweave.operators.resampling import bootstrap_mean
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

ARMS = ("a", "b")
CELLS = ("a0", "a1", "b0", "b1")  # arm and conversion of the 2x2 table
FISHER_TIE_SLACK = 1e-7


def exposures(ab: DataFrame, arms: Sequence[str] = ARMS, by: Sequence[str] = ()) -> DataFrame:
    """Distinct exposure rows with the normalised arm in ``test_group``.

    ``by`` names columns that split the exposures into independent
    experiments or audience segments; every operator below evaluates each
    such group on its own."""
    by = list(by)
    return (ab.select(*by, "user_id", "exposure_ts", "test_group", "conversion").distinct()
            .select(*by, "user_id", "exposure_ts",
                    F.lower(F.trim("test_group")).alias("test_group"), "conversion")
            .where(F.col("test_group").isin(list(arms))))


def _arms_frame(spark: SparkSession, arms: Sequence[str] = ARMS) -> DataFrame:
    return spark.createDataFrame([(a,) for a in arms], "test_group string")


def _arm_grid(rows: DataFrame, by: Sequence[str], arms: Sequence[str] = ARMS) -> DataFrame:
    """Every arm of every group: a literal list without ``by``, else each
    distinct group repeated once per arm (a fixed fan-out, no cross join)."""
    if not by:
        return F.broadcast(_arms_frame(rows.sparkSession, arms))
    return rows.select(*by).distinct().select(
        *by, F.explode(F.array(*[F.lit(a) for a in arms])).alias("test_group"))


def _on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    return left.join(right, list(keys), how) if len(keys) == 1 else keys_join(left, right, keys, how)


def arm_stats(ab: DataFrame, arms: Sequence[str] = ARMS, by: Sequence[str] = ()) -> DataFrame:
    """Per arm (every arm present, even if empty): distinct users, number of
    non-null conversion values, their sum and sum of squares.

    Distinct users are counted from (arm, user) groups, a partial aggregate,
    so a hot arm is spread over many reducers."""
    by = list(by)
    keys = [*by, "test_group"]
    rows = exposures(ab, arms, by)
    users = (rows.select(*keys, "user_id").distinct()
             .groupBy(*keys).agg(F.count("user_id").alias("users")))
    c = F.col("conversion").cast("double")
    sums = rows.groupBy(*keys).agg(
        F.count("conversion").alias("n"),
        F.coalesce(F.sum("conversion"), F.lit(0)).cast("bigint").alias("conversions"),
        F.sum(c).alias("s1"), F.sum(c * c).alias("s2"))
    base = _arm_grid(rows, by, arms)
    return (_on_keys(_on_keys(base, users, keys), sums, keys)
            .select(*keys,
                    F.coalesce("users", F.lit(0).cast("bigint")).alias("users"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    F.coalesce("conversions", F.lit(0).cast("bigint")).alias("conversions"),
                    "s1", "s2"))


def arm_users(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_stats(ab, by=by).select(*by, "test_group", "users")


def arm_conversions(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_stats(ab, by=by).select(*by, "test_group", "conversions")


def conversion_rate(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Conversions (over distinct rows) divided by distinct users."""
    s = arm_stats(ab, by=by)
    return s.select(*by, "test_group", "users", "conversions",
                    F.when(F.col("users") > 0, F.col("conversions") / F.col("users"))
                    .alias("conversion_rate"))


def _per_group(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def conversion_uplift(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rate of arm b minus rate of arm a, absolute and relative to a."""
    r = conversion_rate(ab, by)
    wide = _per_group(r, by, *[
        F.max(F.when(F.col("test_group") == a, F.col("conversion_rate"))).alias(f"rate_{a}")
        for a in ARMS])
    diff = F.col("rate_b") - F.col("rate_a")
    return wide.select(*by, "rate_a", "rate_b", diff.alias("abs_uplift"),
                       F.when(F.col("rate_a") != 0, diff / F.col("rate_a")).alias("rel_uplift"))


def experiment_period(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last exposure and the duration in days: whole 24-hour periods
    between them, plus one."""
    span = _per_group(ab, by, F.min("exposure_ts").alias("start_ts"),
                      F.max("exposure_ts").alias("end_ts"))
    return span.select(*by, "start_ts", "end_ts",
                       (elapsed_days("start_ts", "end_ts") + 1).cast("int").alias("duration_days"))


def arm_values(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct exposure rows counted by arm and conversion value (``rows``): the one
    small table that every significance test reads."""
    return exposures(ab, by=by).groupBy(*by, "test_group", "conversion").agg(F.count(F.lit(1)).alias("rows"))


def arm_moments(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group from ``arm_values``: per arm the number (``n_a``), sum and sum of
    squares of the conversion values, and the cells ``a0, a1, b0, b1`` of the 2x2 table."""
    x, rows = F.col("conversion").cast("double"), F.col("rows")
    cols = []
    for a in ARMS:
        arm = (F.col("test_group") == a) & x.isNotNull()
        cols += [F.coalesce(F.sum(F.when(arm, rows)), F.lit(0)).cast("bigint").alias(f"n_{a}"),
                 F.sum(F.when(arm, x * rows)).alias(f"s1_{a}"), F.sum(F.when(arm, x * x * rows)).alias(f"s2_{a}")]
        cols += [F.coalesce(F.sum(F.when(arm & (x == c), rows)), F.lit(0)).cast("bigint").alias(f"{a}{c}")
                 for c in (0, 1)]
    return _per_group(values, by, *cols)


def _t_columns() -> dict[str, Column]:
    """Means, statistic and degrees of freedom of the pooled t test on ``arm_moments`` rows."""
    na, nb = F.col("n_a"), F.col("n_b")
    ma, mb = F.when(na > 0, F.col("s1_a") / na), F.when(nb > 0, F.col("s1_b") / nb)
    va = F.when(na > 1, (F.col("s2_a") - na * ma * ma) / (na - 1))
    vb = F.when(nb > 1, (F.col("s2_b") - nb * mb * mb) / (nb - 1))
    dof = na + nb - 2
    s2 = F.when(dof > 0, ((na - 1) * va + (nb - 1) * vb) / dof)
    t = F.when((na >= 2) & (nb >= 2) & (s2 > 0), (ma - mb) / F.sqrt(s2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    return {"mean_a": ma, "mean_b": mb, "t": t, "df": dof.cast("bigint")}


def _t_p_value(t: Column, dof: Column) -> Column:
    return F.when(t.isNotNull(), student_t_two_sided(t, dof))


def student_t_test(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pooled-variance two-sided t test of arm a against arm b over distinct
    exposure rows with a conversion value."""
    out = arm_moments(arm_values(ab, by), by).select(
        *by, "n_a", "n_b", *[c.alias(name) for name, c in _t_columns().items()])
    return out.select("*", _t_p_value(F.col("t"), F.col("df")).alias("p_value"))


def contingency_table(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct exposure rows by arm and conversion (0, 1), zero cells kept."""
    by = list(by)
    keys = [*by, "test_group", "conversion"]
    rows = exposures(ab, by=by).where(F.col("conversion").isin(0, 1))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    if by:
        cells = _arm_grid(rows, by).select(
            *by, "test_group", F.explode(F.array(F.lit(0), F.lit(1))).alias("conversion"))
        joined = keys_join(cells, counts, keys, "left")
    else:
        cells = F.broadcast(ab.sparkSession.createDataFrame(
            [(a, c) for a in ARMS for c in (0, 1)], "test_group string, conversion int"))
        joined = cells.join(counts, ["test_group", "conversion"], "left")
    return joined.select(*keys, F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


def _chi_square(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    """Yates-corrected chi-square statistic of a 2x2 table, NULL when a margin is 0."""
    n = a0 + a1 + b0 + b1
    ok = (a0 + a1 > 0) & (b0 + b1 > 0) & (a0 + b0 > 0) & (a1 + b1 > 0)
    stat = F.lit(0.0)
    for seen, row, col in ((a0, a0 + a1, a0 + b0), (a1, a0 + a1, a1 + b1), (b0, b0 + b1, a0 + b0), (b1, b0 + b1, a1 + b1)):
        expected = row * col / n
        off = F.abs(seen - expected)
        off = off - F.least(F.lit(0.5), off)
        stat = stat + off * off / expected
    return F.when(ok, stat)


def _cells_as_doubles() -> list[Column]:
    return [F.col(c).cast("double") for c in CELLS]


def chi_square_test(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Chi-square test of independence on the 2x2 table with Yates'
    continuity correction (one degree of freedom)."""
    out = arm_moments(arm_values(ab, by), by).select(
        *by, _chi_square(*_cells_as_doubles()).alias("statistic"), F.lit(1).alias("dof"),
        sum((F.col(c) for c in CELLS[1:]), F.col(CELLS[0])).alias("n"))
    return out.select(*by, "statistic", "dof",
                      F.when(F.col("statistic").isNotNull(),
                             chi2_upper_tail(F.col("statistic"), F.col("dof"))).alias("p_value"), "n")


def _stirling_error(x: Column) -> Column:
    """log(x!) less Stirling's formula, for x > 0."""
    exact = log_gamma(x + 1) - (x + 0.5) * F.log(x) + x - 0.5 * math.log(2 * math.pi)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (x * x)) / (x * x)) / (x * x)) / x
    return F.when(x > 15, series).otherwise(exact)


def _deviance_rate(d: Column) -> Column:
    """(1 + d) * log(1 + d) - d, without cancellation where d is near 0."""
    series = F.lit(0.0)
    for j in range(15, 1, -1):
        series = series * d + (-1) ** j / (j * (j - 1))
    return F.when(F.abs(d) < 0.1, series * d * d).otherwise((1 + d) * F.log1p(d) - d)


def _log_binomial(k: Column, n: Column, hits: Column, total: Column) -> Column:
    """Log-probability of ``k`` hits in ``n`` draws that each hit with hits / total."""
    def side(part: Column) -> Column:
        """What hits or misses add: ``of`` is their number, ``mean`` the expected one."""
        return _stirling_error(part["of"]) + part["mean"] * _deviance_rate(part["d"])

    def part(of: Column, mean: Column) -> Column:
        return F.struct(of.alias("of"), mean.alias("mean"), ((of - mean) / mean).alias("d"))

    # Both sides go through one expression, which keeps the plan small.
    sides = F.transform(F.array(part(k, n * hits / total), part(n - k, n * (total - hits) / total)), side)
    inner = _stirling_error(n) - sides[0] - sides[1] + 0.5 * F.log(n / (2 * math.pi * k * (n - k)))
    return F.when(k == 0, n * F.log1p(-hits / total)).when(k == n, n * F.log(hits / total)).otherwise(inner)


def _log_hypergeometric(k: Column, row: Column, hits: Column, total: Column) -> Column:
    """Log-probability that ``row`` of ``total`` items, ``hits`` of them marked, hold ``k`` marked.

    A ratio of binomial probabilities in saddle-point form: its terms stay small, so
    it keeps its digits also for tables of billions of rows."""
    draws = F.array(*[F.struct(a.alias("k"), b.alias("n")) for a, b in ((k, row), (hits - k, total - row), (hits, total))])
    logs = F.transform(draws, lambda draw: _log_binomial(draw["k"], draw["n"], hits, total))
    return logs[0] + logs[1] - logs[2]


# Possible tables of one group that are summed together.
FISHER_CHUNK = 10_000


def _likeliest(start: Column, end: Column, row: Column, hits: Column, total: Column) -> Column:
    """Of the tables with ``start`` to ``end`` in a cell the one with the largest probability."""
    return F.greatest(start, F.least(end, F.floor((row + 1) * (hits + 1) / (total + 2))))


def _chunk_sum(start: Column, end: Column, top: Column, limit: Column, row: Column, hits: Column, total: Column) -> Column:
    """Probability of the tables with ``start`` to ``end`` in a cell, of those up to ``limit``, both
    relative to the likeliest of them, ``top``.

    Each table follows from its neighbour by a ratio of whole numbers.  Going down from the
    likeliest on both sides, products can only fade out where they no longer count."""
    def summed(first: Column, last: Column, step: int, ratio) -> Column:
        def add(sums: Column, k: Column) -> Column:
            p = sums["p"] * ratio(k.cast("double"))
            return F.struct(p.alias("p"), (sums["sum"] + F.when(p <= sums["limit"], p).otherwise(0.0)).alias("sum"),
                            sums["limit"].alias("limit"))

        # ``limit`` is handed on with the sums, so it is computed once and not for every table.
        none = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), limit.alias("limit"))
        tables = F.when((last - first) * step >= 0, F.sequence(first, last, F.lit(step).cast("bigint")))
        return F.coalesce(F.aggregate(tables, none, add, lambda sums: sums["sum"]), F.lit(0.0))

    up = summed(top + 1, end, 1, lambda k: (row - k + 1) * (hits - k + 1) / (k * (total - row - hits + k)))
    down = summed(top - 1, start, -1, lambda k: (k + 1) * (total - row - hits + k + 1) / ((row - k) * (hits - k)))
    return up + down + F.when(limit >= 1, 1.0).otherwise(0.0)


def with_fisher(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``odds_ratio`` (b over a) and ``fisher_p`` to one row per group with its 2x2 table.

    With margins fixed, the a1 cell determines the table.  Each group's possible
    tables are cut into chunks that are spread over tasks, and the p-value sums the
    probabilities of those no more likely than the observed one."""
    a0, a1, b0, b1 = (F.col(c) for c in CELLS)
    row_a, col_1, n = a0 + a1, a1 + b1, a0 + a1 + b0 + b1
    degenerate = F.least(row_a, col_1, n - row_a, n - col_1) == 0
    odds = (F.when(degenerate, F.lit(None).cast("double"))
            .when(a1 * b0 == 0, F.when(a0.cast("double") * b1 > 0, F.lit(float("inf"))))
            .otherwise(a0.cast("double") * b1 / (a1.cast("double") * b0)))

    lo, hi = F.greatest(F.lit(0).cast("bigint"), row_a + col_1 - n), F.least(row_a, col_1)
    starts = F.when(~degenerate, F.sequence(lo, hi, F.lit(FISHER_CHUNK).cast("bigint")))
    # A given number of partitions is not merged again, however few bytes the chunks have.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = cells.select("*", F.explode_outer(starts).alias("__start")).repartition(tasks, *by, "__start")
    margins = [m.cast("double").alias(name) for name, m in (("__row", row_a), ("__hits", col_1), ("__n", n))]
    shape = [F.col(c) for c in ("__row", "__hits", "__n")]
    span = [F.col("__start"), F.col("__end")]
    # Only two tables of a chunk go through the logarithms: the likeliest and the observed one.
    log_p = F.transform(F.array("__top", a1), lambda k: _log_hypergeometric(k.cast("double"), *shape))
    limit = F.exp(F.col("__log_p")[1] - F.col("__log_p")[0]) * (1 + FISHER_TIE_SLACK)
    chunks = (chunks.select("*", *margins, F.least(hi, F.col("__start") + FISHER_CHUNK - 1).alias("__end"))
              .select("*", _likeliest(*span, *shape).alias("__top"))
              .select("*", F.when(F.col("__start").isNotNull(), log_p).alias("__log_p"))
              .select("*", (F.exp(F.col("__log_p")[0]) * _chunk_sum(*span, F.col("__top"), limit, *shape)).alias("__p")))
    rest = [c for c in cells.columns if c not in by]
    sums = chunks.groupBy(*by).agg(*[F.first(c).alias(c) for c in rest], F.sum("__p").alias("__p"))
    return sums.select(*by, *rest, odds.alias("odds_ratio"),
                       F.when(degenerate, F.lit(1.0)).otherwise(F.least("__p", F.lit(1.0))).alias("fisher_p"))


def fisher_exact_test(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fisher's exact test (two-sided) and the sample odds ratio b over a."""
    cells = arm_moments(arm_values(ab, by), by).select(*by, *CELLS)
    return with_fisher(cells, by).withColumnRenamed("fisher_p", "p_value")


def significance_of(values: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """The three tests from ``arm_values`` rows, one row per group and test, with sample
    sizes, means and the verdict ``p_value < alpha`` (strict)."""
    inputs = with_fisher(arm_moments(values, by), by)
    wide = inputs.select("*", *[c.alias(name) for name, c in _t_columns().items()],
                         _chi_square(*_cells_as_doubles()).alias("chi"))
    chi_p = F.when(F.col("chi").isNotNull(), chi2_upper_tail(F.col("chi"), F.lit(1)))
    tests = [("student_t", F.col("t"), _t_p_value(F.col("t"), F.col("df"))), ("chi_square", F.col("chi"), chi_p),
             ("fisher_exact", F.col("odds_ratio"), F.col("fisher_p"))]
    rows = F.array(*[F.struct(F.lit(name).alias("test"), stat.alias("statistic"), p.alias("p_value"))
                     for name, stat, p in tests])
    return (wide.select(*by, "n_a", "n_b", "mean_a", "mean_b", F.explode(rows).alias("r"))
            .select(*by, "r.test", "n_a", "n_b", "mean_a", "mean_b", "r.statistic", "r.p_value",
                    (F.col("r.p_value") < alpha).alias("significant")))


def significance_report(ab: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Student t, chi-square and Fisher tests in one table with the verdict
    ``p_value < alpha`` (strict).  The exposures are read once."""
    return significance_of(arm_values(ab, by), alpha, by).select(*by, "test", "statistic", "p_value", "significant")


def significance_by_segment(ab: DataFrame, profiles: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The three tests per payer language and per age, to see where the treatment works.

    Exposures are counted per user before they meet the profiles, whose rows with one
    ``user_id`` are copies.  Users without a profile or value form a NULL value."""
    keys = ["segment", "segment_value"]
    profile = profiles.dropDuplicates(["user_id"]).select(
        "user_id", F.lower(F.trim("language")).alias("language"), F.col("age").cast("string").alias("age"))
    per_user = exposures(ab).where(F.col("conversion").isNotNull()).groupBy("user_id", "test_group", "conversion").count()
    values = F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("segment_value")) for c in ("language", "age")])
    split = per_user.join(profile, "user_id", "left").select("test_group", "conversion", "count", F.inline(values))
    counts = split.groupBy(*keys, "test_group", "conversion").agg(F.sum("count").alias("rows"))
    return significance_of(counts, alpha, keys)


def revenue_test(ab: DataFrame, purchases: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Pooled t test of revenue per exposed user, arm b against arm a, with a confidence
    interval for the difference of means.

    A user's value is what they bought from their first exposure in that arm on, 0 without
    purchases; a ``purchase_id`` counts once and a missing amount as 0."""
    first = (exposures(ab).where(F.col("exposure_ts").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("user_id", "test_group").agg(F.min("exposure_ts").alias("since")))
    bought = purchases.dropDuplicates(["purchase_id"]).select("user_id", "purchase_ts", "amount_usd")
    paid = F.when(F.col("purchase_ts") >= F.col("since"), F.col("amount_usd"))
    spent = (first.join(bought, "user_id", "left").groupBy("user_id", "test_group")
             .agg(F.coalesce(F.sum(paid), F.lit(0)).cast("double").alias("revenue")))
    arm = {a: F.when(F.col("test_group") == a, F.col("revenue")) for a in ARMS}
    m = spent.agg(*[f(arm[a]).alias(f"{name}_{a}") for a in ARMS
                    for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    na, nb = F.col("n_a"), F.col("n_b")
    dof = na + nb - 2
    s2 = F.when((na >= 2) & (nb >= 2), ((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / dof)
    error = F.when(s2 > 0, F.sqrt(s2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    out = m.select("n_a", "n_b", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("difference"),
                   error.alias("__se"), dof.alias("__df"))
    t = -F.col("difference") / F.col("__se")
    reach = F.when(F.col("__se").isNotNull(), F.col("__se") * student_t_critical(F.col("__df"), 1 - confidence))
    return out.select("n_a", "n_b", "mean_a", "mean_b", "difference", t.alias("t"),
                      _t_p_value(t, F.col("__df")).alias("p_value"),
                      (F.col("difference") - reach).alias("ci_low"), (F.col("difference") + reach).alias("ci_high"))


def arm_percentile_range(ab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """2.5th and 97.5th percentiles of the raw conversion values per arm (a
    range of raw values, not an interval for the mean)."""
    by = list(by)
    keys = [*by, "test_group"]
    rows = exposures(ab, by=by)
    q = exact_quantiles(rows, "conversion", [0.025, 0.975], keys)
    return _on_keys(_arm_grid(rows, by), q, keys).select(
        *keys, F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        F.col("q0").alias("p2_5"), F.col("q1").alias("p97_5"))


def bootstrap_mean_ci(ab: DataFrame, replicates: int = 1000, seed: int = 0,
                      by: Sequence[str] = ()) -> DataFrame:
    """Mean conversion per arm with a 95% percentile bootstrap interval."""
    by = list(by)
    keys = [*by, "test_group"]
    rows = exposures(ab, by=by)
    ci = bootstrap_mean(rows, "conversion", keys, replicates=replicates, seed=seed)
    return _on_keys(_arm_grid(rows, by), ci, keys).select(
        *keys, F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "mean", "ci_low", "ci_high")


def arm_histogram(ab: DataFrame, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Histogram of conversion values per arm."""
    keys = [*by, "test_group"]
    return histogram(exposures(ab, by=by), "conversion", bins, keys).select(
        *keys, F.col("bin").cast("int").alias("bin"), "lower", "upper", "count")


def arm_density(ab: DataFrame, grid: int = 200, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density of conversion values per arm on ``grid`` points."""
    return kernel_density(exposures(ab, by=by), "conversion", [*by, "test_group"], grid)


# --------------------------------------------------------------------------
# jobs over a data folder


def _ab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_test_users")


def ab_significance_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exposures to the written significance report."""
    return write_table(significance_report(_ab(spark, data_dir)), "ab_significance_report",
                       order_by=["test"])


def significance_by_week(ab: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The three tests per calendar week of exposure (weeks start on Monday;
    exposures without a timestamp form a NULL week), to see whether the
    effect holds through the test or fades after its first days."""
    weekly = ab.withColumn("exposure_week", F.date_trunc("week", "exposure_ts").cast("date"))
    return significance_report(weekly, alpha, by=["exposure_week"])


def ab_significance_by_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance_by_week(_ab(spark, data_dir))


def significance_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance_by_segment(_ab(spark, data_dir), read_table(spark, data_dir, "ab_test_profiles"))


def revenue_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_test(_ab(spark, data_dir), read_table(spark, data_dir, "ab_test_purchases"))


def arm_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_users(_ab(spark, data_dir))


def arm_conversions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_conversions(_ab(spark, data_dir))


def conversion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_rate(_ab(spark, data_dir))


def experiment_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_period(_ab(spark, data_dir))


def student_t_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_t_test(_ab(spark, data_dir))


def chi_square_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi_square_test(_ab(spark, data_dir))


def fisher_exact_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fisher_exact_test(_ab(spark, data_dir))


def ab_contingency_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contingency_table(_ab(spark, data_dir))


def arm_percentile_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_percentile_range(_ab(spark, data_dir))


def bootstrap_mean_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_mean_ci(_ab(spark, data_dir))


def arm_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_density(_ab(spark, data_dir))


def conversion_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_uplift(_ab(spark, data_dir))


def arm_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_histogram(_ab(spark, data_dir))
