"""Column expressions that turn raw card text into numbers.

Every field of a race card arrives as text typed by a person or scraped from a
page, so each parser is a built-in Spark expression (regular expressions,
``try_cast``, higher-order array functions): it runs inside whole-stage code
generation on the executors and never leaves the JVM.

Each parser has a DuckDB twin (``*_sql``) that states the same rule in SQL
text; the test-suite runs those statements as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (spaces, tabs, line breaks, no-break spaces and the other
# White_Space code points). The same class text is valid in Java and RE2.
WS_CLASS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
TRIM_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# A decimal number written in ASCII: optional sign, digits with an optional
# point, or a leading point, then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
WEIGHT_PATTERN = r"[0-9]+([.,][0-9]+)?"
DIGITS_PATTERN = r"[0-9]+"

# Values a field falls back to when its text cannot be read.
ODDS_DEFAULT = 999.0
DRAW_DEFAULT = 1
WEIGHT_DEFAULT = 60.0
AGE_DEFAULT = 4.0


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def odds_numeric(odds: Column) -> Column:
    """Decimal odds: NULL for missing or ``nan``, 999 for unreadable text."""
    # "nan" holds no comma, so testing it after the comma swap is the same test.
    cleaned = trim_ws(F.replace(odds, F.lit(","), F.lit(".")))
    return (F.when(odds.isNull() | (F.lower(cleaned) == "nan"), F.lit(None).cast("double"))
            .when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))
            .otherwise(F.lit(ODDS_DEFAULT)))


def odds_is_number(odds: Column) -> Column:
    """True when the odds text reads as a number (not a fallback to 999)."""
    cleaned = trim_ws(F.replace(odds, F.lit(","), F.lit(".")))
    return F.coalesce(cleaned.rlike(NUMBER_PATTERN), F.lit(False))


def draw_numeric(draw: Column) -> Column:
    """Integer draw; anything but a whole signed integer gives 1."""
    cleaned = trim_ws(F.replace(draw, F.lit(","), F.lit(".")))
    return F.coalesce(
        F.when(cleaned.rlike(INTEGER_PATTERN), cleaned.try_cast("int")),
        F.lit(DRAW_DEFAULT))


def weight_kg(weight: Column) -> Column:
    """First number in the weight text, comma read as a decimal point; else 60."""
    first = F.regexp_extract(weight, WEIGHT_PATTERN, 0)
    return F.coalesce(F.replace(first, F.lit(","), F.lit(".")).try_cast("double"),
                      F.lit(WEIGHT_DEFAULT))


def age(age_sex: Column) -> Column:
    """First digit run of the age/sex text; else 4."""
    return F.coalesce(F.regexp_extract(age_sex, DIGITS_PATTERN, 0).try_cast("double"),
                      F.lit(AGE_DEFAULT))


def is_female(age_sex: Column) -> Column:
    """1 when the upper-cased age/sex text holds an F anywhere."""
    return F.upper(F.coalesce(age_sex, F.lit(""))).contains("F").cast("int")


def form_finishes(form: Column) -> Column:
    """Past finishes: the digit runs of the form string, as doubles, in order."""
    runs = F.regexp_extract_all(F.coalesce(form, F.lit("")), F.lit(DIGITS_PATTERN), 0)
    return F.transform(runs, lambda x: x.cast("double"))


def recent_wins(finishes: Column) -> Column:
    return F.size(F.filter(finishes, lambda d: d == 1)).cast("int")


def recent_top3(finishes: Column) -> Column:
    return F.size(F.filter(finishes, lambda d: d <= 3)).cast("int")


def recent_weighted(finishes: Column) -> Column:
    """Mean of ``4 - finish`` weighted linearly from 1 (latest) to 0.3 (oldest).

    The divisor is the number of finishes (plus 1e-6), not the weight sum.
    """
    n = F.size(finishes)
    weighted = F.transform(
        finishes,
        lambda d, i: (F.lit(4.0) - d) * F.when(n == 1, F.lit(1.0))
        .otherwise(F.lit(1.0) - F.lit(0.7) * i / (n - 1)))
    total = F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n == 0, F.lit(0.0)).otherwise(total / (n + F.lit(1e-6)))


def placement_label(result: Column) -> Column:
    """Regression label ``1 / (finish + 0.1)``; NULL for non-numeric results."""
    cleaned = trim_ws(result)
    return F.when(cleaned.rlike(NUMBER_PATTERN),
                  F.try_divide(F.lit(1.0), cleaned.try_cast("double") + F.lit(0.1)))


# --- DuckDB twins -----------------------------------------------------------
# SQL text for the same rules, used by the tests' independent DuckDB check.

def trim_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, '{TRIM_PATTERN}', '', 'g')"


def odds_numeric_sql(x: str) -> str:
    cleaned = trim_ws_sql(f"replace({x}, ',', '.')")
    return (f"CASE WHEN {x} IS NULL OR lower({trim_ws_sql(x)}) = 'nan' THEN NULL "
            f"WHEN regexp_matches({cleaned}, '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST({cleaned} AS DOUBLE) ELSE 999.0 END")


def odds_is_number_sql(x: str) -> str:
    cleaned = trim_ws_sql(f"replace({x}, ',', '.')")
    return f"coalesce(regexp_matches({cleaned}, '{NUMBER_PATTERN}'), false)"


def draw_numeric_sql(x: str) -> str:
    cleaned = trim_ws_sql(f"replace({x}, ',', '.')")
    return (f"coalesce(CASE WHEN regexp_matches({cleaned}, '{INTEGER_PATTERN}') "
            f"THEN TRY_CAST({cleaned} AS INTEGER) END, 1)")


def weight_kg_sql(x: str) -> str:
    return (f"coalesce(TRY_CAST(replace(regexp_extract({x}, '{WEIGHT_PATTERN}', 0), ',', '.') "
            f"AS DOUBLE), 60.0)")


def age_sql(x: str) -> str:
    return f"coalesce(TRY_CAST(regexp_extract({x}, '{DIGITS_PATTERN}', 0) AS DOUBLE), 4.0)"


def is_female_sql(x: str) -> str:
    return f"CAST(contains(upper(coalesce({x}, '')), 'F') AS INTEGER)"


def form_finishes_sql(x: str) -> str:
    return (f"list_transform(regexp_extract_all(coalesce({x}, ''), '{DIGITS_PATTERN}'), "
            f"lambda s: CAST(s AS DOUBLE))")


def recent_wins_sql(d: str) -> str:
    return f"CAST(len(list_filter({d}, lambda v: v = 1)) AS INTEGER)"


def recent_top3_sql(d: str) -> str:
    return f"CAST(len(list_filter({d}, lambda v: v <= 3)) AS INTEGER)"


def recent_weighted_sql(d: str) -> str:
    n = f"len({d})"
    terms = (f"list_transform({d}, lambda v, i: (4.0 - v) * CASE WHEN {n} = 1 THEN 1.0 "
             f"ELSE 1.0 - 0.7 * (i - 1) / ({n} - 1) END)")
    return (f"CASE WHEN {n} = 0 THEN 0.0 ELSE "
            f"list_reduce(list_prepend(0.0::DOUBLE, {terms}), lambda a, b: a + b) / ({n} + 1e-6) END")


def placement_label_sql(x: str) -> str:
    cleaned = trim_ws_sql(x)
    return (f"CASE WHEN regexp_matches({cleaned}, '{NUMBER_PATTERN}') "
            f"THEN 1.0 / (TRY_CAST({cleaned} AS DOUBLE) + 0.1) END")
