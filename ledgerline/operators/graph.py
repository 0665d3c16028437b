"""Link account numbers into holders through shared tax ids.

Accounts and tax ids form a bipartite graph with an edge for each pair seen on one line.  Edges are
deduplicated first, so a hot account with millions of lines contributes one edge per tax id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import col_ref, trimmed_spaces
from ledgerline.operators.components import connected_components

ACCOUNT_DIGITS = r"\A[0-9]{1,12}\z"
SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"

# Put before tax ids, so that every component's least node is an account.
TAX_ID_MARK = "~"


def canonical_account(c: Column | str) -> Column:
    """Account trimmed of spaces and left-padded with zeros to 12 digits; null if unusable."""
    t = trimmed_spaces(c)
    return F.when(t.rlike(ACCOUNT_DIGITS), F.lpad(t, 12, "0"))


def canonical_ssn(c: Column | str) -> Column:
    """Tax id trimmed of spaces when it reads NNN-NN-NNNN; null otherwise."""
    t = trimmed_spaces(c)
    return F.when(t.rlike(SSN_PATTERN), t)


def holder_edges(lines: DataFrame, acct_col: str = "acct_num", ssn_col: str = "ssn") -> DataFrame:
    """Distinct (acct_key, ssn_key) pairs seen together with both usable."""
    return (lines.select(canonical_account(col_ref(acct_col)).alias("acct_key"),
                         canonical_ssn(col_ref(ssn_col)).alias("ssn_key"))
                 .where(F.col("acct_key").isNotNull() & F.col("ssn_key").isNotNull())
                 .distinct())


def holder_components(lines: DataFrame) -> DataFrame:
    """One row per linked account: acct_key, holder_key (its component's least account) and n_ssn."""
    edges = holder_edges(lines).select("acct_key", F.concat(F.lit(TAX_ID_MARK), "ssn_key").alias("ssn_key"))
    nodes = connected_components(edges, "acct_key", "ssn_key")
    is_tax_id = F.col("node").startswith(TAX_ID_MARK)
    ssn_per_holder = (nodes.where(is_tax_id).groupBy("component")
                           .agg(F.count(F.lit(1)).alias("n_ssn")))
    return (nodes.where(~is_tax_id).join(ssn_per_holder, "component")
                 .select(F.col("node").alias("acct_key"), F.col("component").alias("holder_key"), "n_ssn"))
