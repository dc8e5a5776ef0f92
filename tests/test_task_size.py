"""Steps over all cards keep a task's memory small, however many rows an input split holds."""

from furlong.operators import cards as C
from furlong.session import SHORT_ROWS_BYTES, SHUFFLED_BYTES
from furlong.sources.tables import read_table


def _steps(df, capsys) -> list[str]:
    """The names of the plan's steps, the last one first."""
    capsys.readouterr()
    df.explain()
    return [line.strip(" +-:").split("(")[0].split(" ")[0] for line in capsys.readouterr().out.splitlines()]


def test_copies_merge_after_rows_are_dealt_out(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (2, "a")], "runner_id long, name string")
    distinct = C.distinct_rows(rows)
    assert sorted(map(tuple, distinct.collect()), key=str) == [(1, "a"), (2, "a"), (None, None)]
    steps = _steps(C.distinct_rows(rows), capsys)
    assert steps.count("Exchange") == 1
    assert "HashAggregate" not in steps[steps.index("Exchange"):]
    assert "Exchange" not in _steps(C.distinct_rows(rows, dealt=True).filter("false"), capsys)


def test_card_tables_are_shuffled_in_small_partitions(spark, tables):
    before = spark.conf.get(SHUFFLED_BYTES, None)
    try:
        spark.conf.unset(SHUFFLED_BYTES)
        read_table(spark, tables, "card_history")
        assert spark.conf.get(SHUFFLED_BYTES) == SHORT_ROWS_BYTES
        spark.conf.set(SHUFFLED_BYTES, "32m")
        read_table(spark, tables, "card_history")
        assert spark.conf.get(SHUFFLED_BYTES) == "32m"
    finally:
        spark.conf.unset(SHUFFLED_BYTES) if before is None else spark.conf.set(SHUFFLED_BYTES, before)
