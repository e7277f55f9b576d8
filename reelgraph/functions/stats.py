"""Statistics used by axiom mining: the normal distribution function and exact z tests."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal distribution function at 1, the closure threshold.
PHI_ONE = NormalDist().cdf(1.0)

CLOSURE = "closure"
EXISTENTIAL = "existential"
UNIVERSAL = "universal"
AXIOMS = (CLOSURE, EXISTENTIAL, UNIVERSAL)


def normal_cdf(z: Column) -> Column:
    """Phi(z) = erfc(-z / sqrt 2) / 2, evaluated by the JVM's commons-math library."""
    arg = (-z / F.lit(math.sqrt(2.0))).cast("double")
    erfc = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg)
    return F.when(z.isNotNull(), erfc.cast("double") / F.lit(2.0))


def existential_lower_bound(alpha: float) -> float:
    """The z above which a name is existential: inverse Phi of Phi(1) - alpha.

    With alpha <= 0 nothing is existential (the bound is 1); with alpha at or
    beyond Phi(1) there is no lower bound.
    """
    if alpha <= 0:
        return 1.0
    if alpha >= PHI_ONE:
        return -math.inf
    return NormalDist().inv_cdf(PHI_ONE - alpha)


def exact_moments(count: Column, n: Column, total: Column, sum_sq: Column) -> dict[str, Column]:
    """Exact integer pieces of z = (c - mean) / sd for one name of a group.

    With n names, S the sum and Q the sum of squares of the counts,
    d = n*c - S and V = n*Q - S^2, so z = d / sqrt(V). Decimals of scale 0 keep
    both exact well beyond the range of a 64-bit integer.
    """
    dec = "decimal(38,0)"
    d = n.cast(dec) * count.cast(dec) - total.cast(dec)
    v = n.cast(dec) * sum_sq.cast(dec) - total.cast(dec) * total.cast(dec)
    return {"d": d, "v": v}


def z_score(d: Column, v: Column) -> Column:
    """z = d / sqrt(V); NULL when the spread is zero."""
    return F.when(v > 0, d.cast("double") / F.sqrt(v.cast("double")))


def axiom_of(d: Column, v: Column, alpha_bound: Column | float) -> Column:
    """Closure when z >= 1 (decided on integers), existential above the bound, else universal.

    NULL when the spread is zero.
    """
    bound = alpha_bound if isinstance(alpha_bound, Column) else F.lit(float(alpha_bound))
    closure = (d > 0) & (d * d >= v)
    return (
        F.when(v <= 0, F.lit(None).cast("string"))
        .when(closure, F.lit(CLOSURE))
        .when(z_score(d, v) > bound, F.lit(EXISTENTIAL))
        .otherwise(F.lit(UNIVERSAL))
    )
