"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The advertising id that a device reports when tracking is off.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Stand-in values clients send for an id they do not have.
MISSING_ID_VALUES = ("", "undefined", ZERO_DEVICE_ID)

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, zone-independent."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col(ts))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of start to the date of end."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == "", None).otherwise(c)


def is_missing_id(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | c.isin(*MISSING_ID_VALUES)


def clean_device_id(c: str | Column) -> Column:
    """Upper-case a 36-character device id; anything else, or all zeros, is null."""
    c = col(c)
    return F.when(
        (F.length(c) == 36) & (F.upper(c) != ZERO_DEVICE_ID), F.upper(c)
    ).otherwise(F.lit(None).cast("string"))


def account_id(c: str | Column) -> Column:
    """The trimmed account id of an app event, or null unless it is all digits."""
    t = F.trim(col(c))
    return F.when(t.rlike("^[0-9]+$"), t)


# --- ledger ---------------------------------------------------------------

def is_cash_entry() -> Column:
    """A paid tournament entry: a SIGNUP row moving real money."""
    return (F.col("trans_type") == "SIGNUP") & (F.col("amount") != 0)


def entry_fee() -> Column:
    """Cash entry fee, positive; null on rows that are not cash entries."""
    return F.when(is_cash_entry(), -F.col("amount"))


def is_deposit(c: str | Column = "trans_type") -> Column:
    return F.lower(col(c)).contains("eposit")


def is_withdrawal(c: str | Column = "trans_type") -> Column:
    return F.lower(col(c)).contains("withdraw")


def money(c: Column) -> Column:
    """Cast to the money type used in every output."""
    return c.cast("decimal(18,2)")


def money_sum(c: Column) -> Column:
    return money(F.sum(c))


def money_sum0(c: Column) -> Column:
    return money(F.coalesce(F.sum(c), F.lit(0)))


# --- devices --------------------------------------------------------------

def os_from_model(model: str | Column) -> Column:
    """Operating system family from a device model string, by ordered prefixes."""
    m = F.lower(col(model))
    apple = (m.startswith("iphone") | m.startswith("ipad") | m.startswith("ipod")
             | m.startswith("imac") | m.startswith("macbook"))
    return (F.when(m.isNull() | apple, "ios")
            .when(m.startswith("kf") | m.startswith("kindle"), "amazon")
            .otherwise("android"))


def device_type_from_model(model: str | Column) -> Column:
    m = F.lower(col(model))
    return (F.when(m.startswith("iphone"), "iphone")
            .when(m.startswith("ipad"), "ipad")
            .when(m.startswith("ipod"), "ipod")
            .when(m.startswith("imac") | m.startswith("macbook"), "apple laptop")
            .otherwise(F.lit(None).cast("string")))


# --- names ----------------------------------------------------------------

def canonical_name(c: str | Column, network: bool = False) -> Column:
    """Fallback canonical form: upper-case, drop a platform suffix, keep A-Z and 0-9."""
    u = F.upper(col(c))
    if network:
        u = F.regexp_replace(u, r" - (IOS|ANDROID)$", "")
    return F.regexp_replace(u, r"[^A-Z0-9]", "")


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a double half away from zero at ``digits`` decimals, computed on
    the scaled binary value (so 4.395 stored as 4.39499.. rounds to 4.39)."""
    scale = float(10 ** digits)
    v = x * F.lit(scale)
    return F.signum(v) * F.floor(F.abs(v) + F.lit(0.5)) / F.lit(scale)


def on_days(ts: str | Column, first_day, last_day=None) -> Column:
    """``first_day <= date(ts) <= last_day`` written as a range on the raw
    timestamp, so the predicate reaches the Parquet scan (row-group skipping).
    Days may be strings or date columns; ``last_day`` defaults to ``first_day``."""
    def as_date(d):
        return F.lit(d).cast("date") if isinstance(d, str) else d
    lo = as_date(first_day)
    hi = as_date(last_day if last_day is not None else first_day)
    return (col(ts) >= lo.cast("timestamp_ntz")) & (col(ts) < F.date_add(hi, 1).cast("timestamp_ntz"))
