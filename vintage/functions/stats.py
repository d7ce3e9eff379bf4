"""Statistical column expressions: logs, white-noise bands, the normal CDF and ADF significance.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_log(c: Column | str) -> Column:
    """Natural log of positive values; NULL for NULL, zero or negative input."""
    c = _col(c)
    return F.when(c > 0, F.log(c.cast("double")))


def confidence_band(n: Column | str, z: float = 1.96) -> Column:
    """Half-width of the white-noise band for a correlogram of ``n`` values: ``z / sqrt(n)``."""
    return F.lit(z) / F.sqrt(_col(n).cast("double"))


def normal_cdf(x: Column | str) -> Column:
    """Standard normal CDF to double precision (Hart et al. 1968, algorithm 5666).

    Spark has no ``erf``; this rational approximation has an absolute error near 1e-15.
    """
    x = _col(x).cast("double")
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)

    # Numerator and denominator polynomials of the central region |x| < 10 / sqrt(2).
    num = F.lit(3.52624965998911e-02)
    for coef in (0.700383064443688, 6.37396220353165, 33.912866078383,
                 112.079291497871, 221.213596169931, 220.206867912376):
        num = num * a + coef
    den = F.lit(8.83883476483184e-02)
    for coef in (1.75566716318264, 16.064177579207, 86.7807322029461,
                 296.564248779674, 637.333633378831, 793.826512519948,
                 440.413735824752):
        den = den * a + coef
    central = e * num / den

    # Continued fraction for the tails.
    cf = a + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    tail = e / cf / 2.506628274631

    lower = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, central).otherwise(tail)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1.0 - lower).otherwise(lower)


# MacKinnon (1994) response-surface coefficients for the p-value of the ADF test with a
# constant and one series: small-p polynomial, large-p polynomial, and the cut-offs.
ADF_PVALUE_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_PVALUE_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_PVALUE_STAR = -1.61
ADF_PVALUE_MIN = -18.83
ADF_PVALUE_MAX = 2.74

# MacKinnon (2010) finite-sample critical values with a constant: b0 + b1/N + b2/N^2 + b3/N^3.
ADF_CRITICAL = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _poly(x: Column, coefs: tuple[float, ...]) -> Column:
    out = F.lit(0.0)
    for power, coef in enumerate(coefs):
        out = out + F.lit(coef) * F.pow(x, float(power))
    return out


def adf_p_value(stat: Column | str) -> Column:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    s = _col(stat).cast("double")
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(s > ADF_PVALUE_MAX, F.lit(1.0))
        .when(s < ADF_PVALUE_MIN, F.lit(0.0))
        .when(s <= ADF_PVALUE_STAR, normal_cdf(_poly(s, ADF_PVALUE_SMALLP)))
        .otherwise(normal_cdf(_poly(s, ADF_PVALUE_LARGEP)))
    )


def adf_critical_value(n_obs: Column | str, level: str) -> Column:
    """Critical value of the ADF statistic at ``level`` ('1%', '5%' or '10%') for ``n_obs``."""
    n = _col(n_obs).cast("double")
    b0, b1, b2, b3 = ADF_CRITICAL[level]
    return F.lit(b0) + F.lit(b1) / n + F.lit(b2) / (n * n) + F.lit(b3) / (n * n * n)


def exp_transform(c: Column | str) -> Column:
    """Exponential, the inverse of the natural-log transform."""
    return F.exp(_col(c).cast("double"))


def adf_significance(stat: Column | str, n_obs: Column | str) -> dict[str, Column]:
    """``p_value, crit_1, crit_5, crit_10`` for an ADF statistic with ``n_obs`` observations."""
    return {
        "p_value": adf_p_value(stat),
        "crit_1": adf_critical_value(n_obs, "1%"),
        "crit_5": adf_critical_value(n_obs, "5%"),
        "crit_10": adf_critical_value(n_obs, "10%"),
    }
