"""Daily archives: route members to their feeds.

Each trading day lands as one ZIP.  Members are routed by the first two
characters of their name, compared case-insensitively: 'pd' prices,
'gl' movers, 'hl' breakouts, 'mc' market caps; everything else is dropped.
The rule is deliberately a plain prefix test, so 'pdf_notice_…' routes as
prices and 'mcx_…' as market caps, exactly as the daily job always did.
Price members are renamed to the two-digit-year form the full build expects
(``pd15042026.csv`` becomes ``Pd150426.csv``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Member-name prefix (lower case) -> feed kind.
MEMBER_KINDS = {"pd": "prices", "gl": "movers", "hl": "breakouts", "mc": "mcap"}


def member_kind(name: Column) -> Column:
    prefix = F.lower(F.substring(name, 1, 2))
    expr = F.lit(None).cast("string")
    for p, kind in reversed(list(MEMBER_KINDS.items())):
        expr = F.when(prefix == p, F.lit(kind)).otherwise(expr)
    return expr


def route_members(members: DataFrame) -> DataFrame:
    """Every archive member with its feed kind and landing name (null when dropped)."""
    kind = member_kind(F.col("member_name"))
    cased = F.concat(F.upper(F.substring("member_name", 1, 1)), F.lower(F.expr("substring(member_name, 2)")))
    staged = members.select("archive_name", "member_name", "landed_at", kind.alias("kind"), cased.alias("_cased"))
    short = F.concat(F.substring("_cased", 1, 6), F.expr("substring(_cased, 9)"))
    price_name = F.when(F.length("_cased") > 12, short).otherwise(F.col("_cased"))
    target = (
        F.when(F.col("kind") == "prices", price_name)
        .when(F.col("kind").isNotNull(), F.col("member_name"))
    )
    return staged.select("archive_name", "member_name", "landed_at", "kind", target.alias("target_name"))
