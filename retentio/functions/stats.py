"""Statistical expressions Spark SQL lacks: the chi-square upper tail and erfc.

Both are plain Column expressions, so they run inside whole-stage code generation
on whatever small aggregated table they are applied to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the complementary error function approximation
# erfc(z) ~ t * exp(-z^2 + P(t)), t = 1 / (1 + z/2), fractional error below 1.2e-7
# (Press et al., Numerical Recipes, section 6.2), in increasing powers of t.
ERFC_COEFFICIENTS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                     0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def erfc(z: Column) -> Column:
    """Complementary error function for z >= 0 (and by symmetry for z < 0)."""
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * a)
    poly = F.lit(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = F.lit(c) + t * poly
    value = t * F.exp(-a * a + poly)
    return F.when(z >= 0, value).otherwise(F.lit(2.0) - value)


def _series(n_terms: Column, first: Column, step) -> Column:
    """Sum of n_terms terms: first, then each previous term times step(i) for i = 1, 2, ..."""
    idx = F.filter(F.sequence(F.lit(1), F.greatest(n_terms - 1, F.lit(1))), lambda i: i <= n_terms - 1)
    init = F.struct(first.alias("s"), first.alias("t"))

    def merge(acc: Column, i: Column) -> Column:
        nxt = acc["t"] * step(i)
        return F.struct((acc["s"] + nxt).alias("s"), nxt.alias("t"))

    return F.when(n_terms <= 0, F.lit(0.0)).otherwise(F.aggregate(idx, init, merge, lambda acc: acc["s"]))


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail probability of the chi-square distribution with integer dof >= 1.

    Even dof: exp(-x/2) * sum_{i<dof/2} (x/2)^i / i!.  Odd dof: erfc(sqrt(x/2)) plus
    exp(-x/2) * sum_{i=1}^{(dof-1)/2} (x/2)^(i-1/2) / Gamma(i+1/2).
    """
    h = x / 2
    even = F.exp(-h) * _series(F.floor(dof / 2).cast("int"), F.lit(1.0), lambda i: h / i)
    first_odd = F.sqrt(h) / F.lit(math.gamma(1.5))
    odd = erfc(F.sqrt(h)) + F.exp(-h) * _series(F.floor((dof - 1) / 2).cast("int"), first_odd, lambda i: h / (i + 0.5))
    value = F.when(dof % 2 == 0, even).otherwise(odd)
    return (F.when(x.isNull() | dof.isNull() | (dof < 1), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), value))))


def sql_erfc(z: str) -> str:
    """The same erfc approximation written as SQL text (for z >= 0)."""
    t = f"(1.0 / (1.0 + 0.5 * ({z})))"
    poly = str(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({c} + {t} * {poly})"
    return f"({t} * exp(-({z}) * ({z}) + {poly}))"


def sql_chi2_sf(x: str, dof: str) -> str:
    """Chi-square upper tail as SQL text for an engine with lgamma and list functions."""
    h = f"(({x}) / 2.0)"
    even = (f"exp(-{h}) * list_sum(list_transform(range(0, ({dof}) // 2), "
            f"lambda i: exp(i * ln({h}) - lgamma(i + 1))))")
    odd = (f"{sql_erfc(f'sqrt({h})')} + exp(-{h}) * coalesce(list_sum(list_transform("
           f"range(1, (({dof}) - 1) // 2 + 1), "
           f"lambda i: exp((i - 0.5) * ln({h}) - lgamma(i + 0.5)))), 0)")
    return (f"CASE WHEN ({x}) IS NULL OR ({dof}) IS NULL OR ({dof}) < 1 THEN NULL "
            f"WHEN ({x}) <= 0 THEN 1.0 "
            f"ELSE least(1.0, greatest(0.0, CASE WHEN ({dof}) % 2 = 0 THEN {even} ELSE {odd} END)) END")
