"""Pseudonymisation that keeps every join intact.

* Names of people and companies become invented names from a keyed hash: a pure function of (kind, value,
  secret), so the same original gets the same pseudonym in every column, table, partition and run, with no mapping
  table to build or join.
* Identity and account numbers become hash-derived digit strings of the same length, never starting with 0.
* Banks are dealt onto five labels round-robin in order of first appearance.
* Loan ids become consecutive numbers from 1001, register first, so schedules still join and orphans stay orphans;
  sheet names that embed a loan id are rewritten to the new id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.hashing import keyed_hash
from furrow.functions.text import is_blank
from furrow.operators.sequence import sequence_number

# Invented words for pseudonyms (not real people or firms).
GIVEN_NAMES = [
    "Aldo", "Brisa", "Ciro", "Dalia", "Elio", "Fara", "Gael", "Hilda", "Iker", "Jana",
    "Koro", "Lia", "Milo", "Nuria", "Otto", "Paz", "Quim", "Rosa", "Saul", "Tea",
]
FAMILY_NAMES = [
    "Arenal", "Bosque", "Cantera", "Duna", "Estero", "Fresno", "Granito", "Helecho", "Islote", "Junco",
    "Laguna", "Monte", "Nogal", "Olmo", "Pradera", "Quebrada", "Roble", "Sauce", "Tierra", "Vega",
]
COMPANY_WORDS = [
    "Agro", "Campo", "Semilla", "Riego", "Cosecha", "Surco", "Grano", "Vivero", "Abono", "Llano",
]
COMPANY_FORMS = ["S.A.S.", "Ltda.", "S.A.", "y Cia."]

# Fictitious bank labels, dealt round-robin in order of first appearance.
BANK_LABELS = ["Banco Norte", "Banco Central", "Banco del Valle", "Banco Andino", "Banco Sur"]


def _pick(words: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h, F.lit(len(words))) + 1).cast("int"))


def _code(secret: str, domain: str, value: Column) -> Column:
    """A 20-hex-digit code (80 bits) that makes pseudonyms of distinct originals distinct."""
    return F.upper(F.substring(F.sha2(F.concat_ws("\u001f", F.lit(secret), F.lit(domain), value), 256), 1, 20))


def pseudonym(kind: str, value: Column, secret: str) -> Column:
    """Invented name for a person or company; NULL and blank values pass unchanged."""
    h1 = keyed_hash(secret, f"{kind}:1", value)
    h2 = keyed_hash(secret, f"{kind}:2", value)
    code = _code(secret, kind, value)
    if kind == "person":
        name = F.concat_ws(" ", _pick(GIVEN_NAMES, h1), _pick(FAMILY_NAMES, h2), code)
    elif kind == "company":
        name = F.concat_ws(" ", _pick(COMPANY_WORDS, h1), _pick(COMPANY_WORDS, h2), _pick(COMPANY_FORMS, h1), code)
    else:
        raise ValueError(kind)
    return F.when(is_blank(value), value).otherwise(name)


def mask_number(value: Column, digits: int, secret: str, domain: str) -> Column:
    """A ``digits``-long number not starting with 0 from a keyed hash; differs from the original."""
    lo, span = 10 ** (digits - 1), 9 * 10 ** (digits - 1)
    first = (F.pmod(keyed_hash(secret, domain, value), F.lit(span)) + F.lit(lo)).cast("string")
    second = (F.pmod(keyed_hash(secret, domain + ":alt", value), F.lit(span)) + F.lit(lo)).cast("string")
    masked = F.when(first == value, second).otherwise(first)
    return F.when(is_blank(value), value).otherwise(masked)


def mask_digits(employees: DataFrame, secret: str) -> DataFrame:
    """Identity numbers to ten invented digits and bank accounts to eleven, per employee row."""
    return employees.select(
        "employee_id",
        mask_number(F.col("id_number"), 10, secret, "id_number").alias("id_number_masked"),
        mask_number(F.col("bank_account"), 11, secret, "bank_account").alias("bank_account_masked"),
    )


def name_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Distinct (kind, original) over (table, column, kind) triples; NULL and blank values excluded.

    Each table is read once: its name columns are unpivoted per row, then all tables are unioned and de-duplicated.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, k in columns:
        by_table.setdefault(t, []).append((c, k))
    parts = []
    for t, cks in by_table.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("original")) for c, k in cks]))
        p = tables[t].select(pairs.alias("_p")).select("_p.kind", "_p.original")
        parts.append(p.where(~is_blank(F.col("original"))))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.distinct()


def pseudonymize_names(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, str]], secret: str
) -> DataFrame:
    """The (kind, original, pseudonym) mapping over all person and company columns."""
    v = name_values(tables, columns)
    p = F.when(F.col("kind") == "person", pseudonym("person", F.col("original"), secret)).otherwise(
        pseudonym("company", F.col("original"), secret)
    )
    return v.select("kind", "original", p.alias("pseudonym"))


def bank_labels(sources: Sequence[tuple[DataFrame, Sequence[str]]], labels: Sequence[str] = BANK_LABELS) -> DataFrame:
    """Number distinct non-blank banks by first appearance and deal them onto ``labels`` round-robin.

    ``sources`` lists (table, order columns) in reading order; each table is read in its order columns, bank last.
    Banks first seen in an earlier source keep that number; the others are numbered after them by their first row
    in this source's order. Each source is numbered with ``sequence_number`` (no single-task sort); the offsets are
    the counts of banks numbered before.
    """
    parts = []
    seen = None
    offset = 0
    for df, order in sources:
        firsts = df.where(~is_blank(F.col("bank"))).groupBy("bank").agg(
            F.min(F.struct(*[F.col(c) for c in order], F.col("bank"))).alias("_first")
        )
        if seen is not None:
            firsts = firsts.join(seen, "bank", "left_anti")
        numbered = sequence_number(firsts, [F.col("_first")], start=offset + 1, name="k").select("bank", "k")
        numbered = numbered.checkpoint()
        offset += numbered.count()
        parts.append(numbered)
        seen = numbered.select("bank") if seen is None else seen.unionByName(numbered.select("bank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    slot = (F.pmod(F.col("k") - 1, F.lit(len(labels))) + 1).cast("int")
    lab = F.element_at(F.array(*[F.lit(x) for x in labels]), slot)
    return out.select("bank", "k", lab.alias("label"))


def surrogate_loan_keys(loans: DataFrame, instalments: DataFrame, start: int = 1001) -> DataFrame:
    """loan_id -> new_id: register ids in ascending text order from ``start``, then orphan schedule ids."""
    reg = loans.select("loan_id").where(F.col("loan_id").isNotNull()).distinct().withColumn("_g", F.lit(0))
    orph = (
        instalments.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
        .join(reg.select("loan_id"), "loan_id", "left_anti").withColumn("_g", F.lit(1))
    )
    keyed = sequence_number(reg.unionByName(orph), [F.col("_g"), F.col("loan_id")], start=start, name="_n")
    return keyed.select("loan_id", F.col("_n").cast("string").alias("new_id"))


def rewrite_sheet_column(
    df: DataFrame, column: str, key_map: DataFrame, prefix: str = "Amort_Banco_", unknown: str = "0000"
) -> DataFrame:
    """``df`` with sheet names in ``column`` that end in '_<number>' rewritten to carry the pseudonymous loan id.

    The number, written without leading zeros, is looked up as an original loan id in ``key_map`` (loan_id,
    new_id); a number no loan has becomes ``unknown``. Names not ending in a whole number, blank or NULL, stay.
    """
    tail = F.substring_index(F.col(column), "_", -1)
    numeric = tail.rlike(r"^[0-9]+$") & ~is_blank(F.col(column))
    m = key_map.select(F.col("loan_id").alias("_num"), F.col("new_id").alias("_sheet_id"))
    j = df.withColumn("_num", F.when(numeric, F.regexp_replace(tail, r"^0+(?=[0-9])", ""))).join(m, "_num", "left")
    new = F.when(numeric, F.concat(F.lit(prefix), F.coalesce(F.col("_sheet_id"), F.lit(unknown)))).otherwise(
        F.col(column)
    )
    return j.withColumn(column, new).drop("_num", "_sheet_id")


def rewrite_sheet_names(loans: DataFrame, key_map: DataFrame) -> DataFrame:
    """Each loans row: loan id and sheet name as stored, and the rewritten sheet name."""
    out = rewrite_sheet_column(loans.withColumn("new_sheet_name", F.col("sheet_name")), "new_sheet_name", key_map)
    return out.select("loan_id", "sheet_name", "new_sheet_name")


SURROGATE_LOAN_KEYS_SQL = """
with r as (select distinct loan_id, 0 as g from loans where loan_id is not null),
o as (select distinct loan_id, 1 as g from instalments
      where loan_id is not null and loan_id not in (select loan_id from r)),
u as (select * from r union all select * from o)
select loan_id, cast(1000 + row_number() over (order by g, loan_id) as varchar) as new_id from u
"""

REWRITE_SHEET_NAMES_SQL = """
with r as (select distinct loan_id, 0 as g from loans where loan_id is not null),
o as (select distinct loan_id, 1 as g from instalments
      where loan_id is not null and loan_id not in (select loan_id from r)),
u as (select * from r union all select * from o),
k as (select loan_id, cast(1000 + row_number() over (order by g, loan_id) as varchar) as new_id from u)
select l.loan_id, l.sheet_name,
  case when regexp_full_match(split_part(l.sheet_name, '_', -1), '[0-9]+') and trim(l.sheet_name) <> ''
       then 'Amort_Banco_' || coalesce(k.new_id, '0000') else l.sheet_name end as new_sheet_name
from loans l left join k
  on regexp_full_match(split_part(l.sheet_name, '_', -1), '[0-9]+')
 and k.loan_id = coalesce(nullif(ltrim(split_part(l.sheet_name, '_', -1), '0'), ''), '0')
"""

PSEUDONYMIZE_BANKS_SQL = """
with f as (
  select bank, 0 as src, row_number() over (order by loan_id nulls first, bank) as pos from loans where trim(bank) <> ''
  union all
  select bank, 1, row_number() over (order by loan_id nulls first, due_date nulls first, bank) from instalments where trim(bank) <> ''
  union all
  select bank, 2, row_number() over (order by employee_id nulls first, bank) from employees where trim(bank) <> ''),
b as (select bank, min((src, pos)) as first_seen from f group by bank),
k as (select bank, row_number() over (order by first_seen) as k from b)
select bank, cast(k as bigint) as k,
  (['Banco Norte', 'Banco Central', 'Banco del Valle', 'Banco Andino', 'Banco Sur'])[((k - 1) % 5) + 1] as label
from k
"""


def mask_digits_sql(secret: str) -> str:
    """SQL for ``mask_digits`` with the same keyed hash (first 15 hex digits of sha256 as a 60-bit integer)."""

    def h(domain: str, col: str) -> str:
        return f"('0x' || substr(sha256(concat_ws(chr(31), '{secret}', '{domain}', {col})), 1, 15))::bigint"

    def mask(col: str, digits: int, domain: str) -> str:
        lo, span = 10 ** (digits - 1), 9 * 10 ** (digits - 1)
        first = f"cast(({h(domain, col)} % {span}) + {lo} as varchar)"
        second = f"cast(({h(domain + ':alt', col)} % {span}) + {lo} as varchar)"
        return (f"case when {col} is null or trim({col}) = '' then {col} "
                f"when {first} = {col} then {second} else {first} end")

    return (f"select employee_id, {mask('id_number', 10, 'id_number')} as id_number_masked, "
            f"{mask('bank_account', 11, 'bank_account')} as bank_account_masked from employees")


def pseudonymize_names_sql(secret: str, columns: Sequence[tuple[str, str, str]]) -> str:
    """SQL for ``pseudonymize_names`` over (table, column, kind) triples, with the same keyed hashes and words."""

    def h(domain: str) -> str:
        return f"('0x' || substr(sha256(concat_ws(chr(31), '{secret}', {domain}, original)), 1, 15))::bigint"

    def pick(words: list[str], domain: str) -> str:
        arr = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"
        return f"{arr}[({h(domain)} % {len(words)}) + 1]"

    code = f"upper(substr(sha256(concat_ws(chr(31), '{secret}', kind, original)), 1, 20))"
    person = f"concat_ws(' ', {pick(GIVEN_NAMES, "'person:1'")}, {pick(FAMILY_NAMES, "'person:2'")}, {code})"
    company = (
        f"concat_ws(' ', {pick(COMPANY_WORDS, "'company:1'")}, {pick(COMPANY_WORDS, "'company:2'")}, "
        f"{pick(COMPANY_FORMS, "'company:1'")}, {code})"
    )
    values = "\nunion\n".join(
        f"select '{k}' as kind, {c} as original from {t} where {c} is not null and trim({c}) <> ''"
        for t, c, k in columns
    )
    return (f"with v as ({values})\nselect kind, original, "
            f"case when kind = 'person' then {person} else {company} end as pseudonym from v")
