"""Per-caller column masks.

A mask is a plain projection. The caller's privilege is resolved to a boolean once,
before the plan is built, so Catalyst folds the ``CASE`` away: an unprivileged plan
projects a literal and never reads the masked column from storage.

Masks are not a security boundary: anyone who can read the files bypasses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.vocab import REDACTED


def mask_pii_col(col: Column | str, privileged: bool) -> Column:
    """Name and e-mail: the stored value for a privileged caller, else the redaction
    literal, even where the stored value is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c if privileged else F.lit(REDACTED)


def mask_score_col(col: Column | str, privileged: bool) -> Column:
    """Numeric risk score: stored value for a privileged caller, else NULL of type INT."""
    c = F.col(col) if isinstance(col, str) else col
    return c if privileged else F.lit(None).cast("int")


def mask_pii(df: DataFrame, cols=("customer_name", "email"), privileged: bool = False) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    if privileged or not present:
        return df
    return df.withColumns({c: mask_pii_col(c, False) for c in present})


def mask_score(df: DataFrame, col: str = "risk_score", privileged: bool = False) -> DataFrame:
    if privileged or col not in df.columns:
        return df
    return df.withColumn(col, mask_score_col(col, False))


def mask_accounts(accounts: DataFrame, privileged: bool) -> DataFrame:
    return mask_pii(accounts, privileged=privileged)


def mask_scores(scores: DataFrame, privileged: bool) -> DataFrame:
    return mask_score(scores, privileged=privileged)


def register_masks(spark: SparkSession, privileged: bool) -> None:
    """SQL functions ``mask_pii(STRING)`` and ``mask_score(INT)`` for this caller."""
    flag = "TRUE" if privileged else "FALSE"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_pii(v STRING) RETURNS STRING "
        f"RETURN CASE WHEN {flag} THEN v ELSE '{REDACTED}' END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_score(v INT) RETURNS INT "
        f"RETURN CASE WHEN {flag} THEN v ELSE CAST(NULL AS INT) END")
