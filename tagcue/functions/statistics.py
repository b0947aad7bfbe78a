"""Association statistics and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    greatest,
    lit,
    log1p,
    md5,
    rint,
    substring,
    when,
    xxhash64,
)

# Chi-squared critical value for one degree of freedom at p = 0.001.
LLR_SIGNIFICANCE_THRESHOLD = 10.83


def round_half_up(value: Column, decimals: int = 6) -> Column:
    """Round a non-negative double half up, so that ranks do not depend on summation order.

    The built-in `round` allocates a BigDecimal per row, so it is only used for values too large for the bigint path.
    """
    scale = 10.0**decimals
    in_safe_range = value < 2.0**52 / scale
    return when(in_safe_range, floor(value * scale + 0.5) / scale).otherwise(
        F.round(value, decimals)
    )


def log_likelihood_ratio(both: str, first: str, second: str, total: str) -> Column:
    """Compute the G-test statistic (Dunning 1993) for two events, rounded to six decimals.

    The arguments name the columns holding the joint count, the two marginal counts and the total row count.
    The statistic is high for both positive and negative association.

    Every cell of the 2x2 contingency table deviates from its expected count by the same amount, so the terms can
    use `log1p`. The textbook difference of entropies loses precision at billions of rows.
    """
    k, a, b, n = (col(name).cast("double") for name in (both, first, second, total))
    excess = k * n - a * b

    def cell_term(observed: Column, relative_excess: Column) -> Column:
        return when(observed > 0, observed * log1p(relative_excess)).otherwise(0.0)

    diagonal = cell_term(k, excess / (a * b)) + cell_term(
        n - a - b + k, excess / ((n - a) * (n - b))
    )
    off_diagonal = cell_term(a - k, -excess / (a * (n - b))) + cell_term(
        b - k, -excess / (b * (n - a))
    )
    # `round_half_up` would repeat this long expression three times, and the JVM does not compile oversized methods.
    return rint(greatest(2 * (diagonal + off_diagonal), lit(0.0)) * 1e6) / 1e6


def attracts(both: str, first: str, second: str, total: str) -> Column:
    """Check whether two events co-occur more often than expected under independence.

    Floating-point rounding can make two products equal but cannot reorder them, so only ties need slow decimal math.
    """

    def compute_products(data_type: str) -> tuple[Column, Column]:
        k, a, b, n = (
            col(name).cast(data_type) for name in (both, first, second, total)
        )
        return k * n, a * b

    observed, expected = compute_products("double")
    exact_observed, exact_expected = compute_products("decimal(19,0)")
    return when(observed != expected, observed > expected).otherwise(
        exact_observed > exact_expected
    )


def in_row_sample(rate: float) -> Column:
    """Check whether a pair is in a deterministic sample by `row_id`, which keeps or drops a row's pairs together."""
    return xxhash64("row_id") / 2.0**64 + 0.5 <= rate


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Hash the seed and the columns' string values to a number in [0, 1] that is stable across task retries."""
    digest = md5(
        concat_ws("|", lit(str(seed)), *(col(name).cast("string") for name in key_cols))
    )
    return conv(substring(digest, 1, 8), 16, 10).cast("double") / 0xFFFFFFFF
