"""Normal and Student's t distribution functions, which Spark SQL does not provide."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients, lowest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
_NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720e0, 1.0),
    (5.46378491116411436990e0, 5.99832206555887937690e-1),
    (1.78482653991729133580e0, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({constant!r}D + {x} * {_polynomial_sql(higher_order, x)})"
        if higher_order
        else f"{constant!r}D"
    )


def _rational_sql(coefficients: Sequence[tuple[float, float]], x: str) -> str:
    numerator, denominator = zip(*coefficients, strict=True)
    return f"{_polynomial_sql(numerator, f'({x})')} / {_polynomial_sql(denominator, f'({x})')}"


def tail_depth(probability_col: str) -> Column:
    """Return sqrt(-log(min(p, 1 - p))), the input to the tail approximations in `normal_quantile`."""
    return F.sqrt(-F.log(F.least(F.col(probability_col), 1 - F.col(probability_col))))


def normal_quantile(probability_col: str, depth_col: str) -> Column:
    """Return the standard normal quantile of a probability strictly between 0 and 1, to about 16 digits.

    `depth_col` holds the precomputed `tail_depth`, which the polynomials would otherwise evaluate 14 times.
    """
    offset = f"(`{probability_col}` - 0.5D)"
    return F.expr(f"""CASE
            WHEN abs({offset}) <= 0.425D THEN {offset} * {_rational_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {offset} * {offset}")}
            WHEN `{depth_col}` <= 5 THEN sign({offset}) * {_rational_sql(_NEAR_TAIL_COEFFICIENTS, f"`{depth_col}` - 1.6D")}
            ELSE sign({offset}) * {_rational_sql(_FAR_TAIL_COEFFICIENTS, f"`{depth_col}` - 5")}
        END""")


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of Student's t, using the Commons Math library that ships with Spark."""
    incomplete_beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.try_divide(degrees_of_freedom, degrees_of_freedom + t * t),
        degrees_of_freedom / 2,
        F.lit(0.5),
    )
    return F.when(
        t.isNotNull() & (degrees_of_freedom > 0), incomplete_beta.cast("double")
    )
