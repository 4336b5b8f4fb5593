"""User accounts and memberships: password-reset eligibility and card expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions import instant


def blocking_codes(codes: DataFrame, now: dt.datetime, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Unused codes created at or after ``now - window``; there is no upper bound."""
    return codes.filter((F.col("usato") == F.lit(False)) & (F.col("created_at") >= instant(now - window)))


def reset_eligible_accounts(accounts: DataFrame, codes: DataFrame, now: dt.datetime,
                            email: str | None = None) -> DataFrame:
    """Accounts with no unused reset code from the last hour (codes after ``now`` also block).

    An account is identified by its email; rows without one are not accounts.
    """
    accounts = accounts.filter(F.col("email").isNotNull())
    if email is not None:
        accounts = accounts.filter(F.col("email") == F.lit(email))
    return accounts.join(blocking_codes(codes, now).select("email"), "email", "left_anti")


def membership_expiry(members: DataFrame, as_of: dt.date, tenant: int | None = None) -> DataFrame:
    """Per tenant: cards expiring within three months and cards already expired.

    Expired is expiry <= as_of + 1 day; expiring is later than that and within
    as_of + 3 months, and a NULL expiry counts as expiring. With ``tenant`` the
    result is one row even when the tenant has no members (then NULLs).
    """
    tomorrow = F.date_add(F.lit(as_of), 1)
    horizon = F.add_months(F.lit(as_of), 3)
    exp = F.col("data_scadenza_tessera")
    scaduti = F.sum(F.when(exp <= tomorrow, 1).otherwise(0)).cast("long").alias("scaduti")
    in_scadenza = F.sum(
        F.when(exp.isNull() | ((exp > tomorrow) & (exp <= horizon)), 1).otherwise(0)
    ).cast("long").alias("in_scadenza")
    if tenant is not None:
        return members.filter(F.col("id_ass") == F.lit(tenant)).agg(in_scadenza, scaduti).select(
            F.lit(tenant).cast("long").alias("id_ass"), "in_scadenza", "scaduti"
        )
    return members.groupBy("id_ass").agg(in_scadenza, scaduti)
