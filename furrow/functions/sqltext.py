"""SQL text fragments for the plain-SQL statements kept beside each report.

Each report module carries the SQL that states what it computes, over tables registered under their stored names.
The statements use only portable SQL (CTEs, CASE, windows), and percentages are rounded in integer cents so that
halves go away from zero exactly, as in ``furrow.functions.money``.
"""


def pct_sql(num: str, den: str, places: int, scale: int = 100) -> str:
    """SQL for round_half_away(scale * num / den, places), NULL when den is NULL or 0."""
    a = f"cast(({num}) * 100 as hugeint)"
    b = f"cast(({den}) * 100 as hugeint)"
    factor = 2 * scale * 10**places
    q = f"(({factor} * abs({a}) + abs({b})) // (2 * abs({b})))"
    unit = "0." + "0" * (places - 1) + "1"
    return (
        f"(case when ({den}) is null or ({den}) = 0 or ({num}) is null then null "
        f"else cast(cast(sign({a}) * sign({b}) * {q} as decimal(38,0)) * {unit} as decimal(38,{places})) end)"
    )


def slice_sql(year: int, view: str, scenario: str) -> str:
    return f"fiscal_year = {year} and view_name in ('{view}', 'fixed') and scenario in ('{scenario}', 'fixed')"
