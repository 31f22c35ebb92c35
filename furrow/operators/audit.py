"""Data-quality audits: schema listing, unparseable values, orphan keys, repeated keys, NULLs and rejects.

Each check is a distributed aggregate over whole tables; findings come back as one tidy table so they can be
stored, compared between loads and alerted on. Each table is scanned once per layer with all its counts in a
single ``agg``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import slash_date
from furrow.sources.specs import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, TEXT_TYPES, text_types_of, type_failure

FINDINGS_SCHEMA = "layer string, table_name string, column_name string, item string, n_rows bigint"

ORPHAN_CHECKS = [
    ("instalments", "loan_id", "loans", "loan_id"),
    ("budget_lines", "cycle_id", "crop_cycles", "cycle_id"),
    ("invoice_lines", "cycle_id", "crop_cycles", "cycle_id"),
    ("timesheets", "employee_id", "employees", "employee_id"),
]
DUPLICATE_CHECKS = [
    ("loans", "loan_id"),
    ("crop_cycles", "cycle_id"),
    ("employees", "employee_id"),
    ("invoice_lines", "line_id"),
    ("budget_lines", "cost_id"),
]
NULL_CHECKS = [
    ("invoice_lines", "cycle_id"),
    ("ledger_entries", "amount"),
    ("ledger_entries", "direction"),
    ("ledger_entries", "view_name"),
    ("ledger_entries", "scenario"),
    ("ledger_entries", "fiscal_year"),
    ("ledger_entries", "period"),
    ("misc_entries", "amount"),
    ("misc_entries", "direction"),
    ("misc_entries", "view_name"),
    ("misc_entries", "origin"),
    ("misc_entries", "entry_date"),
    ("instalments", "loan_id"),
    ("instalments", "due_date"),
    ("instalments", "cash_out"),
    ("instalments", "principal"),
]


def schema_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column's type and nullability by table and position, with the count of values failing a text type."""
    bad_counts = {}
    for t, df in tables.items():
        checks = text_types_of(t)
        if checks:
            row = df.agg(*[F.count_if(type_failure(k, F.col(c))).alias(c) for c, k in checks])
            bad_counts[t] = (row, [c for c, _ in checks])
    rows = []
    for t, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), f.nullable))
    listing = spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, is_nullable boolean"
    )
    parts = [
        row.select(F.lit(t).alias("table_name"), F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c) for c in cols]))).alias("column_name", "n_bad"))
        for t, (row, cols) in bad_counts.items()
    ]
    if not parts:
        return listing.withColumn("n_bad", F.lit(None).cast("bigint"))
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    return listing.join(bad, ["table_name", "column_name"], "left").select(
        "table_name", "ordinal", "column_name", "data_type", "is_nullable", "n_bad"
    )


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child keys with no parent and their child row counts; a NULL key is reported as one NULL row."""
    counts = child.groupBy(F.col(key).alias("item")).agg(F.count("*").alias("n_rows"))
    parents = parent.select(F.col(parent_key).alias("item")).distinct()
    return counts.join(parents, "item", "left_anti")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once (NULLs group together) and how often."""
    return df.groupBy(F.col(key).alias("item")).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs per column in one pass; blank text is not NULL."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    m = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c) for c in columns]))
    return row.select(F.explode(m).alias("column_name", "n_rows"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Four-layer audit as one findings table (layer, table_name, column_name, item, n_rows).

    type: values of text-typed columns that fail their type (one row per column, even 0); orphan: child keys with
    no parent; duplicate: repeated keys; null: NULLs in critical columns (one row per column, even 0). The type
    layer is driven by the schema listing, so only columns stored as text are parsed.
    """
    listing = {(t, f.name): f.dataType.simpleString() for t, df in tables.items() for f in df.schema.fields}
    parts = []
    # Type and NULL counts of one table come from a single aggregate over it.
    checks: dict[str, list[tuple[str, str, object]]] = {}
    for t, c, kind in TEXT_TYPES:
        if t in tables and listing.get((t, c)) == "string":
            checks.setdefault(t, []).append(("type", c, F.count_if(type_failure(kind, F.col(c)))))
    for t, c in NULL_CHECKS:
        if t in tables:
            checks.setdefault(t, []).append(("null", c, F.count_if(F.col(c).isNull())))
    for t, cs in checks.items():
        row = tables[t].agg(*[e.cast("bigint").alias(f"{i}") for i, (_, _, e) in enumerate(cs)])
        items = F.array(*[
            F.struct(F.lit(layer).alias("layer"), F.lit(c).alias("column_name"), F.col(f"{i}").alias("n_rows"))
            for i, (layer, c, _) in enumerate(cs)
        ])
        parts.append(
            row.select(F.explode(items).alias("x")).select(
                "x.layer", F.lit(t).alias("table_name"), "x.column_name", F.lit(None).cast("string").alias("item"),
                "x.n_rows",
            )
        )
    for child, key, parent, pkey in ORPHAN_CHECKS:
        o = orphan_keys(tables[child], key, tables[parent], pkey)
        parts.append(o.select(F.lit("orphan").alias("layer"), F.lit(child).alias("table_name"),
                              F.lit(key).alias("column_name"), F.col("item").cast("string"), "n_rows"))
    for t, key in DUPLICATE_CHECKS:
        d = duplicate_keys(tables[t], key)
        parts.append(d.select(F.lit("duplicate").alias("layer"), F.lit(t).alias("table_name"),
                              F.lit(key).alias("column_name"), F.col("item").cast("string"), "n_rows"))
    return _union(parts).select(
        "layer", "table_name", "column_name", "item", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, primary-key, not-null and foreign-key violations per (table, rule, column), without loading anything.

    primary_key counts rows whose non-NULL key occurs more than once; foreign_key counts rows whose non-NULL key
    has no parent. Only rules with violations are listed.
    """
    parts = []
    # Type and not-null counts of one table come from a single aggregate over it.
    checks: dict[str, list[tuple[str, str, object]]] = {}
    for t, c, kind in TEXT_TYPES:
        if t in tables:
            checks.setdefault(t, []).append(("type", c, F.count_if(type_failure(kind, F.col(c)))))
    for t, c in sorted(set(REQUIRED)):
        if t in tables:
            checks.setdefault(t, []).append(("not_null", c, F.count_if(F.col(c).isNull())))
    for t, cs in checks.items():
        row = tables[t].agg(*[e.cast("bigint").alias(f"{i}") for i, (_, _, e) in enumerate(cs)])
        items = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"{i}").alias("n_rows"))
            for i, (rule, c, _) in enumerate(cs)
        ])
        parts.append(row.select(F.explode(items).alias("x")).select(
            F.lit(t).alias("table_name"), "x.rule", "x.column_name", "x.n_rows"))
    for t, key in PRIMARY_KEYS.items():
        if t not in tables:
            continue
        dup = duplicate_keys(tables[t].where(F.col(key).isNotNull()), key)
        parts.append(dup.agg(F.sum("n_rows").cast("bigint").alias("n_rows")).select(
            F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
            F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows")))
    for child, key, parent, pkey in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pkey).alias(key)).distinct()
        bad = tables[child].where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        parts.append(bad.agg(F.count("*").cast("bigint").alias("n_rows")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(key).alias("column_name"),
            "n_rows"))
    return _union(parts).where(F.col("n_rows") > 0)


def misc_entry_rejects(misc: DataFrame) -> DataFrame:
    """Hand-entered movements that cannot be loaded, once per reason (bad_date, missing_date, missing_amount)."""
    d = F.col("entry_date")
    reasons = F.array(
        F.when(d.isNotNull() & (d != "") & slash_date(d).isNull(), F.lit("bad_date")),
        F.when(d.isNull() | (d == ""), F.lit("missing_date")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
    )
    r = misc.select("entry_code", "entry_date", F.explode(reasons).alias("reason"))
    return r.where(F.col("reason").isNotNull())


MISC_ENTRY_REJECTS_SQL = """
with r as (
  select entry_code, entry_date,
    case when entry_date is not null and entry_date <> '' and not (
           regexp_full_match(entry_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           and try_strptime(entry_date, '%Y/%m/%d') is not null) then 'bad_date' end as r1,
    case when entry_date is null or entry_date = '' then 'missing_date' end as r2,
    case when amount is null then 'missing_amount' end as r3
  from misc_entries)
select entry_code, entry_date, reason from (
  select entry_code, entry_date, unnest([r1, r2, r3]) as reason from r) where reason is not null
"""


_DATE_BAD = ("({c} is not null and {c} <> '' and not (regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
             "and try_strptime({c}, '%Y/%m/%d') is not null))")
_MONTH_OK = ("((regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') and substr({c}, 6, 2)::int between 1 and 12) "
             "or (regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{4}}') and substr({c}, 1, 2)::int between 1 and 12) "
             "or (regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') and try_strptime({c}, '%Y/%m/%d') is not null))")
_WHOLE_OK = "regexp_full_match({c}, '-?[0-9]+(\\.0)?')"
_FLAG_OK = "{c} in ('SI', 'NO')"


def type_failure_sql(kind: str, c: str) -> str:
    if kind == "date":
        return _DATE_BAD.format(c=c)
    ok = {"month": _MONTH_OK, "whole": _WHOLE_OK, "flag": _FLAG_OK}[kind].format(c=c)
    return f"({c} is not null and {c} <> '' and not {ok})"


_TYPE_SQL = "\nunion all\n".join(
    f"select 'type' as layer, '{t}' as table_name, '{c}' as column_name, null::varchar as item, "
    f"count(*) filter (where {type_failure_sql(k, c)}) as n_rows from {t}"
    for t, c, k in TEXT_TYPES
)
_ORPHAN_SQL = "\nunion all\n".join(
    f"select 'orphan', '{ch}', '{k}', {k}::varchar, count(*) from {ch} "
    f"where {k} is null or {k} not in (select {pk} from {p} where {pk} is not null) group by {k}"
    for ch, k, p, pk in ORPHAN_CHECKS
)
_DUP_SQL = "\nunion all\n".join(
    f"select 'duplicate', '{t}', '{k}', {k}::varchar, count(*) from {t} group by {k} having count(*) > 1"
    for t, k in DUPLICATE_CHECKS
)
_NULL_SQL = "\nunion all\n".join(
    f"select 'null', '{t}', '{c}', null::varchar, count(*) filter (where {c} is null) from {t}" for t, c in NULL_CHECKS
)

INTEGRITY_AUDIT_SQL = (
    "select layer, table_name, column_name, item, cast(n_rows as bigint) as n_rows from (\n"
    + "\nunion all\n".join([_TYPE_SQL, _ORPHAN_SQL, _DUP_SQL, _NULL_SQL])
    + "\n)"
)

_CV_TYPE = "\nunion all\n".join(
    f"select '{t}' as table_name, 'type' as rule, '{c}' as column_name, "
    f"count(*) filter (where {type_failure_sql(k, c)}) as n_rows from {t}"
    for t, c, k in TEXT_TYPES
)
_CV_PK = "\nunion all\n".join(
    f"select '{t}', 'primary_key', '{k}', coalesce(sum(n), 0) from "
    f"(select count(*) as n from {t} where {k} is not null group by {k} having count(*) > 1)"
    for t, k in PRIMARY_KEYS.items()
)
_CV_NN = "\nunion all\n".join(
    f"select '{t}', 'not_null', '{c}', count(*) filter (where {c} is null) from {t}" for t, c in sorted(set(REQUIRED))
)
_CV_FK = "\nunion all\n".join(
    f"select '{ch}', 'foreign_key', '{k}', count(*) from {ch} "
    f"where {k} is not null and {k} not in (select {pk} from {p} where {pk} is not null)"
    for ch, k, p, pk in FOREIGN_KEYS
)

CONSTRAINT_VIOLATIONS_SQL = (
    "select table_name, rule, column_name, cast(n_rows as bigint) as n_rows from (\n"
    + "\nunion all\n".join([_CV_TYPE, _CV_PK, _CV_NN, _CV_FK])
    + "\n) where n_rows > 0"
)


def _schema_audit_sql() -> str:
    from furrow.sources.tables import FARM_TABLES

    names = ", ".join(f"'{t}'" for t in FARM_TABLES)
    bad = "\nunion all\n".join(
        f"select '{t}' as table_name, '{c}' as column_name, cast(count(*) filter (where {type_failure_sql(k, c)}) as bigint)"
        f" as n_bad from {t}"
        for t, c, k in TEXT_TYPES
    )
    return f"""
with cols as (
  select table_name, cast(ordinal_position as int) as ordinal, column_name,
    case when data_type = 'VARCHAR' then 'string' when data_type = 'BIGINT' then 'bigint'
         when data_type = 'INTEGER' then 'int' when data_type = 'DATE' then 'date'
         when data_type = 'TIMESTAMP' then 'timestamp_ntz' else lower(data_type) end as data_type,
    is_nullable = 'YES' as is_nullable
  from information_schema.columns where table_name in ({names})),
bad as ({bad})
select cols.table_name, ordinal, cols.column_name, data_type, is_nullable, bad.n_bad
from cols left join bad on bad.table_name = cols.table_name and bad.column_name = cols.column_name
"""


SCHEMA_AUDIT_SQL = _schema_audit_sql()
