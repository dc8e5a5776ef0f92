"""The column parsers against plain-Python statements of the same rules, on random text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furlong.functions import parsing as P

# Characters that make card text hard: digits, signs, separators, exponent
# letters, spaces, tabs, no-break spaces, brackets and result letters.
ALPHABET = "0123456789+-.,eE aAnNfFHM\t ()/kg"
WHITESPACE = " \t\n\x0b\x0c\r\u0085 "
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def odds_rule(s):
    if s is None or s.strip(WHITESPACE).lower() == "nan":
        return None
    cleaned = s.replace(",", ".").strip(WHITESPACE)
    return float(cleaned) if NUMBER.fullmatch(cleaned) else 999.0


def draw_rule(s):
    cleaned = (s or "").replace(",", ".").strip(WHITESPACE)
    return int(cleaned) if re.fullmatch(r"[+-]?[0-9]+", cleaned) and abs(int(cleaned)) < 2**31 else 1


def weight_rule(s):
    m = re.search(r"[0-9]+([.,][0-9]+)?", s or "")
    return float(m.group(0).replace(",", ".")) if m else 60.0


def form_rule(s):
    d = [float(x) for x in re.findall(r"[0-9]+", s or "")]
    n = len(d)
    if n == 0:
        return 0, 0, 0.0
    w = [1.0 if n == 1 else 1 - 0.7 * i / (n - 1) for i in range(n)]
    return (sum(1 for x in d if x == 1), sum(1 for x in d if x <= 3),
            sum((4 - x) * wi for x, wi in zip(d, w)) / (n + 1e-6))


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isinf(a) and a == b)
    return a == b


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
                 min_size=50, max_size=200)


@settings(max_examples=4, deadline=None)
@given(texts)
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    d = P.form_finishes(F.col("s"))
    rows = df.select("i", "s", P.odds_numeric(F.col("s")).alias("odds"),
                     P.draw_numeric(F.col("s")).alias("draw"),
                     P.weight_kg(F.col("s")).alias("weight"),
                     P.recent_wins(d).alias("wins"), P.recent_top3(d).alias("top3"),
                     P.recent_weighted(d).alias("score")).collect()
    for r in rows:
        assert same(r.odds, odds_rule(r.s)), (r.s, r.odds)
        assert same(r.draw, draw_rule(r.s)), (r.s, r.draw)
        assert same(r.weight, weight_rule(r.s)), (r.s, r.weight)
        wins, top3, score = form_rule(r.s)
        assert (r.wins, r.top3) == (wins, top3), r.s
        assert same(r.score, score), (r.s, r.score)
