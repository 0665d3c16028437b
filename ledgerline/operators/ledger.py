"""Reports and exports over cleaned transactions: statements, the joint ledger and tokenized rows."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.columns import amount_decimal, is_calendar_date, trimmed_spaces
from ledgerline.operators.graph import canonical_account


def account_statements(cleaned: DataFrame) -> DataFrame:
    """Per account, currency and month: transactions, money spent and refunded, and the running total.

    ``cleaned`` is the output of the default cleaning; rows that differ only in gender are one transaction.
    Rows without a usable account, a plain amount or a real date are left out.  Currencies
    are trimmed and upper-cased, blank ones count as null.  Months without a transaction have no row.
    """
    currency = F.nullif(F.upper(trimmed_spaces("currency")), F.lit(""))
    lines = (cleaned.drop("gender").distinct()
                    .select(canonical_account("acct_num").alias("acct_key"), currency.alias("currency"),
                            F.trunc(is_calendar_date("trans_date"), "month").alias("month"), amount_decimal("amt").alias("amount"))
                    .where("acct_key is not null and month is not null and amount is not null"))
    total = lambda amount: F.sum(amount).cast("decimal(28,2)")
    # A month is one row before the running total, so a busy account sorts no more rows than a quiet one.
    months = lines.groupBy("acct_key", "currency", "month").agg(
        F.count(F.lit(1)).alias("n_txn"), total(F.greatest("amount", F.lit(0))).alias("spent"),
        total(-F.least("amount", F.lit(0))).alias("refunded"), total("amount").alias("_amount"))
    so_far = Window.partitionBy("acct_key", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("running_total", F.sum("_amount").over(so_far).cast("decimal(28,2)")).drop("_amount")


def rounded_amount(value: Column) -> Column:
    """A double as ``decimal(18,2)``: its shortest decimal form, rounded with halves away from zero.

    Null for NaN, infinities and amounts that do not fit.
    """
    exact = value.cast("string").try_cast("decimal(38,22)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def unified_ledger(txn: DataFrame, card: DataFrame) -> DataFrame:
    """The cleaned CSV feed and the cleaned card feed as one typed table; every input row stays.

    Dates that are no real calendar date, and amounts that are not plain or too large, are null.
    """
    def entries(feed: str, rows: DataFrame, entry: str, amount: Column) -> DataFrame:
        return rows.select(F.lit(feed).alias("feed"), F.col(entry).cast("string").alias("entry"), "acct_num", "ssn", "gender",
                           is_calendar_date("trans_date").alias("entry_date"), amount.alias("amount"), "channel")

    return entries("txn", txn, "trans_id", amount_decimal("amt")).unionByName(
        entries("card", card, "entry_id", rounded_amount(F.col("amount"))))


def tokenized(secret: str):
    """A column function from keys to stable tokens: the SHA-256 of ``secret`` and the key.

    The secret travels inside the function's code only.  As a literal it would show in plans, and so in logs.
    """
    start = secret.encode()

    def tokens(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: hashlib.sha256(start + key.encode()).hexdigest(), na_action="ignore")

    return F.pandas_udf(tokens, StringType())


def pseudonymized_export(cleaned: DataFrame, secret: str) -> DataFrame:
    """Cleaned transactions for analysts: tokens for tax id and account, birth year, no free text.

    Equal keys (trimmed of spaces) get equal tokens in every run with the same ``secret``, so exports can be
    joined.  Who has the secret can test guesses, so keep it where the export's readers cannot see it.
    """
    token = tokenized(secret)
    return cleaned.select(
        token(trimmed_spaces("ssn")).alias("holder_token"), token(trimmed_spaces("acct_num")).alias("account_token"),
        F.year(is_calendar_date("dob")).alias("birth_year"), "gender", "trans_date", "amt", "currency", "category", "channel")
