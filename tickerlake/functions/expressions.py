"""Column-expression helpers shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sentiment thresholds on the mean label score: at or above +0.05 is Positive,
# at or below -0.05 is Negative, anything else (NULL included) is Neutral.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05

# Escape character for LIKE patterns built from ids. No id carries it, so '%' and
# '_' inside an id keep acting as wildcards and a backslash stays a plain character.
LIKE_ESCAPE = "\u0001"

# Beyond this magnitude a double has no fractional digits worth rounding and
# would overflow the exact decimal used for rounding.
_ROUNDING_LIMIT = 1e26


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; NULL when a term is NULL or the base is 0."""
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero, in exact decimal.

    The double is first turned into a decimal with 10 fractional digits, so a
    stored 1.005 (binary 1.00499999...) rounds to 1.01 as a decimal engine would,
    not to 1.0 as binary rounding of the double does.
    """
    exact = F.round(value.cast(DecimalType(38, 10)), scale).cast("double")
    return F.when(F.abs(value) < F.lit(_ROUNDING_LIMIT), exact).otherwise(value)


def sentiment_score(label: Column) -> Column:
    """+1 for POSITIVE, -1 for NEGATIVE (any case), 0 for anything else or NULL."""
    upper = F.upper(label)
    return (
        F.when(upper == F.lit("POSITIVE"), F.lit(1))
        .when(upper == F.lit("NEGATIVE"), F.lit(-1))
        .otherwise(F.lit(0))
    )


def sentiment_label(mean_score: Column) -> Column:
    """Label an unrounded mean score; NULL (no articles) is Neutral."""
    return (
        F.when(mean_score >= F.lit(POSITIVE_THRESHOLD), F.lit("Positive"))
        .when(mean_score <= F.lit(NEGATIVE_THRESHOLD), F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def contains_pattern(text: Column, needle: Column) -> Column:
    """Case-insensitive substring test with SQL LIKE semantics.

    ``lower(text) LIKE '%' || lower(needle) || '%'``: no word boundary, and
    ``_`` / ``%`` inside the needle are wildcards. NULL text gives NULL (false
    in a filter).
    """
    pattern = F.concat(F.lit("%"), F.lower(needle), F.lit("%"))
    return F.like(F.lower(text), pattern, F.lit(LIKE_ESCAPE))


def coin_name(coin_id: Column, description: Column) -> Column:
    """Display name: the mapped currency's description, else the coin id."""
    return F.coalesce(description, coin_id)


def coin_symbol(coin_id: Column, currency_code: Column) -> Column:
    """Symbol: the mapped currency's code, else the id's first three characters upper-cased."""
    return F.coalesce(currency_code, F.upper(F.substring(coin_id, 1, 3)))


def nan_to_zero(value: Column) -> Column:
    """NULL and NaN become 0.0."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))
