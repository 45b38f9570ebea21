"""Distribution tails for the significance tests.

Spark SQL has no incomplete beta or gamma function, but the JVM it runs on
ships Apache Commons Math.  ``java_method`` calls its static special
functions; they return text, so results are cast back to double, and a
NULL argument would raise, so every call is guarded.  These run on
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _guard(value: Column, *args: Column) -> Column:
    ok = None
    for a in args:
        cond = a.isNotNull() & ~F.isnan(a.cast("double"))
        ok = cond if ok is None else ok & cond
    return F.when(ok, value)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _guard(_call(_BETA, "regularizedBeta", x, a, b), x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return _guard(_call(_GAMMA, "regularizedGammaQ", a, x), a, x)


def log_gamma(x: Column) -> Column:
    return _guard(_call(_GAMMA, "logGamma", x), x)


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    dof_d = dof.cast("double")
    x = dof_d / (dof_d + t * t)
    return regularized_beta(x, dof_d / 2, F.lit(0.5))


def student_t_critical(dof: Column, alpha: float) -> Column:
    """The t with P(|T| >= t) = ``alpha``, found by halving the range it must lie in."""
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0 / alpha).alias("hi"))

    def halve(span: Column, _: Column) -> Column:
        middle = (span["lo"] + span["hi"]) / 2
        above = student_t_two_sided(middle, dof) > alpha
        return F.struct(F.when(above, middle).otherwise(span["lo"]).alias("lo"),
                        F.when(above, span["hi"]).otherwise(middle).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, halve, lambda span: (span["lo"] + span["hi"]) / 2)


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    return regularized_gamma_q(dof.cast("double") / 2, stat / 2)


def normal_quantile(u: Column) -> Column:
    """Inverse of the standard normal CDF."""
    return F.sqrt(F.lit(2.0)) * _guard(_call(_ERF, "erfInv", u * 2 - 1), u)
