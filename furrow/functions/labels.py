"""Ledger axis labels and the slice predicate.

A ledger row has a view (planned, actual, or the wildcard fixed) and an income scenario (low, base, high, or the
wildcard fixed). A report picks one view and one scenario and always includes the fixed rows. Labels compare
exactly: case and spaces count, so dirty variants such as 'ACTUAL' or ' fixed' never match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INCOME = "income"
EXPENSE = "expense"
DIRECTIONS = (INCOME, EXPENSE)

PLANNED = "planned"
ACTUAL = "actual"
FIXED = "fixed"
VIEWS = (PLANNED, ACTUAL)
VALID_VIEWS = (PLANNED, ACTUAL, FIXED)

SCENARIOS = ("low", "base", "high")
VALID_SCENARIOS = ("low", "base", "high", FIXED)


def view_is(view: str, col: str = "view_name") -> Column:
    """True for rows of the chosen view or the fixed wildcard."""
    return F.col(col).isin(view, FIXED)


def scenario_is(scenario: str, col: str = "scenario") -> Column:
    """True for rows of the chosen scenario or the fixed wildcard."""
    return F.col(col).isin(scenario, FIXED)


def slice_predicate(year: int, view: str, scenario: str) -> Column:
    """One fiscal year, one view plus fixed, one scenario plus fixed. NULL in any of the three drops the row."""
    return (F.col("fiscal_year") == F.lit(year)) & view_is(view) & scenario_is(scenario)
