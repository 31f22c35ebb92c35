"""Pseudonymise the farm tables by a policy and write every table, masked or not, under a new folder.

The policy is data: (table, column, rule). Names and digit masks are column expressions (no shuffle); banks and
loan ids use small mapping tables built once from all their columns and joined back, so every table and column
shares one mapping and joins between tables survive. A missing policy column fails the job by default, naming
it, so a renamed column can never leak.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import privacy
from furrow.sources.specs import FREE_TEXT
from furrow.sources.store import VersionedStore, new_version

POLICY = [
    ("employees", "first_names", "person"),
    ("employees", "last_names", "person"),
    ("employees", "full_name", "person"),
    ("misc_entries", "responsible", "person"),
    ("misc_entries", "counterparty", "person"),
    ("invoice_lines", "holder", "person"),
    ("loans", "holder", "person"),
    ("field_log", "responsible", "person"),
    ("invoice_lines", "supplier", "company"),
    ("loans", "bank", "bank"),
    ("instalments", "bank", "bank"),
    ("employees", "bank", "bank"),
    ("employees", "id_number", "identity_number"),
    ("employees", "bank_account", "account_number"),
    ("loans", "loan_id", "loan_id"),
    ("instalments", "loan_id", "loan_id"),
    ("loans", "sheet_name", "sheet_name"),
]

BANK_ORDER = [("loans", ["loan_id", "bank"]), ("instalments", ["loan_id", "due_date", "bank"]),
              ("employees", ["employee_id", "bank"])]


class MissingPolicyColumn(KeyError):
    pass


def check_policy(tables: Mapping[str, DataFrame], policy: Sequence[tuple[str, str, str]], strict: bool = True) -> list:
    missing = [f"{t}.{c}" for t, c, _ in policy if t in tables and c not in tables[t].columns]
    missing += [f"{t} (table)" for t, _, _ in policy if t not in tables]
    if missing:
        msg = "policy columns missing: " + ", ".join(sorted(set(missing)))
        if strict:
            raise MissingPolicyColumn(msg)
        warnings.warn(msg)
    return missing


def anonymize_tables(
    tables: Mapping[str, DataFrame], secret: str, policy: Sequence[tuple[str, str, str]] = POLICY, strict: bool = True
) -> dict[str, DataFrame]:
    """Every table with its policy columns pseudonymised; row counts and key joins are preserved."""
    check_policy(tables, policy, strict)
    policy = [(t, c, r) for t, c, r in policy if t in tables and c in tables[t].columns]
    out = dict(tables)
    banks = None
    if any(r == "bank" for _, _, r in policy):
        sources = [(tables[t], order) for t, order in BANK_ORDER if t in tables]
        banks = privacy.bank_labels(sources).select(F.col("bank").alias("_bank"), F.col("label").alias("_label"))
    keys = None
    if any(r in ("loan_id", "sheet_name") for _, _, r in policy) and "loans" in tables and "instalments" in tables:
        keys = privacy.surrogate_loan_keys(tables["loans"], tables["instalments"]).checkpoint()
    for t in tables:
        df = out[t]
        cols = df.columns
        for tt, c, rule in policy:
            if tt != t:
                continue
            if rule in ("person", "company"):
                df = df.withColumn(c, privacy.pseudonym(rule, F.col(c), secret))
            elif rule == "identity_number":
                df = df.withColumn(c, privacy.mask_number(F.col(c), 10, secret, "id_number"))
            elif rule == "account_number":
                df = df.withColumn(c, privacy.mask_number(F.col(c), 11, secret, "bank_account"))
            elif rule == "bank":
                df = df.join(banks, F.col(c) == F.col("_bank"), "left").withColumn(
                    c, F.coalesce(F.col("_label"), F.col(c))
                ).drop("_bank", "_label")
            elif rule == "sheet_name":
                df = privacy.rewrite_sheet_column(df, c, keys)
        # Loan ids last: sheet names are rewritten from the original ids.
        for tt, c, rule in policy:
            if tt == t and rule == "loan_id":
                m = keys.select(F.col("loan_id").alias("_old"), F.col("new_id").alias("_new"))
                df = df.join(m, F.col(c) == F.col("_old"), "left").withColumn(c, F.coalesce(F.col("_new"), F.col(c)))
                df = df.drop("_old", "_new")
        out[t] = df.select(*cols)
    return out


def anonymize_dataset(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target_root: str,
    secret: str,
    policy: Sequence[tuple[str, str, str]] = POLICY,
    strict: bool = True,
    parallel: int = 4,
) -> DataFrame:
    """Write all tables pseudonymised under ``target_root`` (one committed version); return the policy report.

    The report has one row per policy table and column with its rule and its number of non-NULL values; a second
    table, ``_unmasked_free_text``, lists the free-text columns left as they are, for review.
    """
    masked = anonymize_tables(tables, secret, policy, strict)
    store = VersionedStore(spark, target_root)
    version = new_version()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda t: store.write(t, masked[t], version), list(masked)))
    free = [(t, c) for t, c in FREE_TEXT if t in tables and c in tables[t].columns]
    store.write("_unmasked_free_text", spark.createDataFrame(free, "table_name string, column_name string"), version)
    store.commit(version, "anonymize")
    parts = []
    for t, df in tables.items():
        own = [(c, rule) for name, c, rule in policy if name == t and c in df.columns]
        if own:  # one pass over each table counts all its columns
            counts = df.agg(*[F.count(c).alias(c) for c, _ in own])
            lines = [
                F.struct(
                    F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).alias("n_values")
                )
                for c, rule in own
            ]
            parts.append(counts.select(F.inline(F.array(*lines))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


ANONYMIZE_REPORT_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, '{r}' as rule, cast(count({c}) as bigint) as n_values from {t}"
    for t, c, r in POLICY
)
