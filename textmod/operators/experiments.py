"""Experiment analysis on per-unit metrics: Welch's t test and CUPED variance reduction.

Units are reduced to one row each before any statistics, so an experiment costs one small
aggregation per arm; the arm table (experiments x arms rows) is all that is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arm_stats(units: DataFrame, metric: str = "y") -> DataFrame:
    """Per (experiment, arm): n, mean and sample variance of the metric."""
    return units.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg(metric).alias("mean"), F.var_samp(metric).alias("var"))


def welch_compare(units: DataFrame, metric: str = "y", control: str = "control") -> DataFrame:
    """Each non-control arm against control: difference of means, standard error, Welch's t
    (null when the error is 0) and Welch-Satterthwaite degrees of freedom (null if undefined)."""
    return welch_from_stats(arm_stats(units, metric), control)


def welch_from_stats(s: DataFrame, control: str = "control", extra: tuple[str, ...] = ()) -> DataFrame:
    """Welch's comparison from an arm table (experiment, arm, n, mean, var, *extra).  Each arm
    reads its experiment's control row through a window over that small table, so the units
    behind it are aggregated once; ``extra`` columns of the arm rows are kept."""
    w = Window.partitionBy("experiment")
    is_c = F.col("arm") == control
    j = (s.withColumn("n_control", F.max(F.when(is_c, F.col("n"))).over(w))
         .withColumn("mean_control", F.max(F.when(is_c, F.col("mean"))).over(w))
         .withColumn("_var_c", F.max(F.when(is_c, F.col("var"))).over(w))
         .withColumn("_has_c", F.max(is_c.cast("int")).over(w))
         .where((F.col("_has_c") == 1) & ~is_c)
         .select("experiment", "arm", F.col("n").alias("n_arm"), F.col("mean").alias("mean_arm"),
                 F.col("var").alias("_var_a"), "n_control", "mean_control", "_var_c", *extra))
    va = F.col("_var_a") / F.col("n_arm")
    vc = F.col("_var_c") / F.col("n_control")
    se = F.sqrt(va + vc)
    dof = F.try_divide(F.pow(se, 4), F.try_divide(F.pow(va, 2), F.col("n_arm") - 1)
                       + F.try_divide(F.pow(vc, 2), F.col("n_control") - 1))
    return (j.withColumn("diff", F.col("mean_arm") - F.col("mean_control"))
            .withColumn("se", se)
            .withColumn("t", F.when(F.col("se") != 0, F.col("diff") / F.col("se")))
            .withColumn("df", dof)
            .select("experiment", "arm", F.col("n_control").cast("bigint"), F.col("n_arm").cast("bigint"),
                    "mean_control", "mean_arm", "diff", "se", "t", "df", *extra))


def cuped_compare(units: DataFrame, metric: str = "y", covariate: str = "x",
                  control: str = "control") -> DataFrame:
    """Welch's comparison of ``y_adj = y - theta (x - mean x)``, with the pooled
    ``theta = cov(x, y) / var(x)`` per experiment (0 when var(x) is 0 or undefined), plus
    ``theta`` and ``variance_removed = 1 - var(y_adj) / var(y)`` over the experiment's units.

    The units are aggregated once, to per-arm counts, means, variances and covariance.  The
    experiment's pooled moments follow from those by the pairwise combination formulas (stable:
    within-arm sums of squares plus the spread of the arm means), and the adjusted metric's
    arm mean and variance are exact linear algebra: ``mean_y - theta (mean_x - pooled mean_x)``
    and ``var_y + theta^2 var_x - 2 theta cov_xy``.  All of it runs on the arm table."""
    x, y = F.col(covariate), F.col(metric)
    s = units.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("_my"), F.avg(x).alias("_mx"),
        F.var_samp(y).alias("_vy"), F.var_samp(x).alias("_vx"), F.covar_samp(x, y).alias("_cxy"))
    w = Window.partitionBy("experiment")
    n = F.col("n")
    s = (s.withColumn("_n", F.sum(n).over(w))
         .withColumn("_pmx", F.sum(n * F.col("_mx")).over(w) / F.col("_n"))
         .withColumn("_pmy", F.sum(n * F.col("_my")).over(w) / F.col("_n")))
    dx, dy = F.col("_mx") - F.col("_pmx"), F.col("_my") - F.col("_pmy")

    def within(v: str) -> Column:
        return F.coalesce((n - 1) * F.col(v), F.lit(0.0))

    dof = F.when(F.col("_n") > 1, F.col("_n") - 1)
    s = (s.withColumn("_pvx", F.sum(within("_vx") + n * dx * dx).over(w) / dof)
         .withColumn("_pvy", F.sum(within("_vy") + n * dy * dy).over(w) / dof)
         .withColumn("_pcxy", F.sum(within("_cxy") + n * dx * dy).over(w) / dof))
    theta = F.when(F.coalesce(F.col("_pvx"), F.lit(0.0)) != 0, F.col("_pcxy") / F.col("_pvx")).otherwise(0.0)
    s = s.withColumn("theta", theta)
    th = F.col("theta")
    pooled_adj = F.col("_pvy") + th * th * F.col("_pvx") - 2 * th * F.col("_pcxy")
    arms = s.select(
        "experiment", "arm", "n", "theta",
        (F.col("_my") - th * dx).alias("mean"),
        (F.col("_vy") + th * th * F.col("_vx") - 2 * th * F.col("_cxy")).alias("var"),
        (1 - F.try_divide(pooled_adj, F.col("_pvy"))).alias("variance_removed"))
    return welch_from_stats(arms, control, ("theta", "variance_removed")).select(
        "experiment", "arm", "theta", "diff", "se", "t", "df", "variance_removed")
