"""Row-level clinical rules for retention, viral load results and demographics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, trim, when

from carefold import codes
from carefold.functions.text import code_to_label, plain_number


def retention_label(
    last_scheduled: Column, as_of: Column, grace_days: int = codes.GRACE_DAYS
) -> Column:
    """Return active if the latest scheduled appointment is at most ``grace_days`` overdue, else lost to follow-up."""
    return when(datediff(as_of, last_scheduled) <= grace_days, codes.ACTIVE).otherwise(
        codes.LOST_TO_FOLLOW_UP
    )


def is_active() -> Column:
    """Check whether the patient's retention status is active."""
    return col("estado") == codes.ACTIVE


def is_expected_in_care() -> Column:
    """Check whether a roster patient is expected to attend: not deceased, transferred or suspended."""
    return (col("death") == 0) & (isnull("state") | (col("state") == codes.ABANDONED))


def is_unexplained_dropout() -> Column:
    """Check whether a roster patient is out of care with no recorded death or exit."""
    return ~is_active() & (col("death") == 0) & isnull("state")


def result_value(numeric: Column, coded: Column) -> Column:
    """Format a viral load as its numeric value, falling back to the coded answer's label, then an empty string."""
    return coalesce(
        plain_number(numeric), code_to_label(coded, codes.VIRAL_LOAD_LABELS), lit("")
    )


def result_type(coded: Column) -> Column:
    """Classify a result as numeric or qualitative. A coded answer takes precedence over a numeric value."""
    return when(coded.isNull(), codes.NUMERIC_RESULT).otherwise(
        codes.QUALITATIVE_RESULT
    )


def is_valid_result(numeric: Column, coded: Column) -> Column:
    """Check whether a viral load has a non-negative count or, if the count is null, a known coded answer."""
    return coalesce(numeric >= 0, coded.isin(*codes.VIRAL_LOAD_LABELS), lit(False))


def is_high_viral_load(numeric: Column) -> Column:
    """Check whether a viral load is unsuppressed. Always false for results without a numeric value."""
    return coalesce(numeric >= codes.HIGH_VIRAL_LOAD, lit(False))


def sex(gender: Column) -> Column:
    """Normalize gender to ``F`` or ``M``, ignoring case and padding; return null for other values."""
    return code_to_label(trim(gender), {"F": "F", "f": "F", "M": "M", "m": "M"})


def age_band(age: Column) -> Column:
    """Return the reporting age band, or null if the age is null or negative."""
    return (
        when(age >= 50, "50+")
        .when(age >= 25, "25-49")
        .when(age >= 15, "15-24")
        .when(age >= 0, "0-14")
    )
