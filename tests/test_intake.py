"""Uploads, pages, history appends and exports on small made-up inputs."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from furlong.plans import intake, market
from furlong.sources import exports as X
from furlong.sources import history as H
from furlong.sources.pages import extract_runner_rows
from oracle import sf_dir


def test_page_rules():
    # Made-up page: header row, th cells, nested tags, entity, comment, short row, second table.
    html = ("<html><body><div><table><thead><tr><th>N</th><th>Cheval</th></tr></thead><tbody>"
            "<tr><th>1</th><td><a href='#'><b>A</b> B</a></td><td>1a</td><td>4H</td>"
            "<td>56 &amp; 1</td><td><!-- c -->3,2</td></tr>"
            "<tr><td>2</td><td>C</td><td>2a</td></tr>"
            "<tr><td>3</td><td>D</td><td>3a</td><td>5F</td><td></td></tr>"
            "<tr><td>4</td><td>E</td><td>0a</td><td>6M</td></tr>"
            "</tbody></table></div><table><tr><td>x</td></tr></table></body></html>")
    status, rows = extract_runner_rows(html)
    assert status == "ok"
    assert [r["row_no"] for r in rows] == [1, 2, 3]
    assert rows[0] == {"draw": "1", "name": "AB", "form": "1a", "age_sex": "4H",
                       "weight": "56 & 1", "odds": "3,2", "row_no": 1}
    assert rows[1]["weight"] == "5F" and rows[1]["odds"] == ""
    assert rows[2]["weight"] == "0a" and rows[2]["odds"] == "6M"
    assert extract_runner_rows("<p>none</p>")[0] == "no_table"
    assert extract_runner_rows("<table><tr><td>h</td></tr><tr><td>1</td></tr></table>")[0] == "no_rows"


def test_page_statuses_cover_every_page(spark):
    d = sf_dir("sf0.01")
    status = intake.page_extraction_status(spark, d).toPandas()
    pages = spark.read.parquet(os.path.join(d, "race_pages.parquet")).toPandas()
    assert sorted(status.page_id) == sorted(pages.page_id)
    errors = pages[pages.http_status.notna() & (pages.http_status != 200)].page_id
    assert set(status[status.status == "http_error"].page_id) == set(errors)
    cards = intake.extract_page_cards(spark, d).groupBy("page_id").count().toPandas()
    ok = status[status.status == "ok"].set_index("page_id").n_runners
    assert dict(zip(cards.page_id, cards["count"])) == ok.to_dict()


def test_history_batch_written_once(spark):
    # A made-up one-row history and one new card.
    base = spark.createDataFrame([(1, 10, "A", "1", "2.0", None, None, None, "1", None, None,
                                   dt.datetime(2024, 1, 1), 5)], H.HISTORY_SCHEMA)
    cards = spark.createDataFrame([(2, 20, "B", "1", "3.0")],
                                  "race_id long, runner_id long, name string, draw string, odds string")
    folder = tempfile.mkdtemp(prefix="history-test-") + "/batches"
    history = H.read_history(spark, base, folder)
    b = H.next_batch_id(history)
    assert b == 6
    assert H.append_batch(spark, cards, history, folder, b, dt.datetime(2025, 1, 1))
    history = H.read_history(spark, base, folder)
    assert history.count() == 2
    assert not H.append_batch(spark, cards, history, folder, b, dt.datetime(2025, 1, 2))
    assert not H.append_batch(spark, cards, history, folder, 5, dt.datetime(2025, 1, 2))
    assert H.read_history(spark, base, folder).count() == 2


def test_append_history_adds_distinct_new_cards(spark):
    d = sf_dir("sf0.01")
    out = intake.append_history(spark, d)
    base = spark.read.parquet(os.path.join(d, "card_history.parquet"))
    new = spark.read.parquet(os.path.join(d, "race_cards.parquet")).dropDuplicates()
    top = base.agg(F.max("batch_id")).first()[0]
    assert out.count() == base.count() + new.count()
    added = out.filter(F.col("batch_id") == top + 1)
    assert added.count() == new.count()
    assert added.select("source_ts").distinct().count() == 1
    assert added.filter(F.col("placement").isNotNull() | F.col("rank").isNotNull()).count() == 0


def test_json_export_round_trip(spark):
    d = sf_dir("sf0.01")
    got = intake.export_ranked_json(spark, d).collect()
    ranked = market.market_ranking(spark, d).toPandas()
    assert len(got) == ranked.race_id.nunique()
    for row in got[:50]:
        records = json.loads(row.records)
        want = ranked[ranked.race_id == row.race_id].sort_values("race_rank")
        assert [r["runner_id"] for r in records] == list(want.runner_id)
        assert [r["race_rank"] for r in records] == list(range(1, len(records) + 1))
        assert set(records[0]) == set(market.RANKED_COLUMNS)


def test_csv_export_keeps_races_in_rank_order(spark):
    d = sf_dir("sf0.01")
    ranked = market.market_ranking(spark, d)
    folder = tempfile.mkdtemp(prefix="export-test-")
    path = X.export_csv(ranked, folder, dt.datetime(2026, 5, 4, 3, 2, 1))
    assert path.endswith("ranking_20260504_030201.csv")
    for part in sorted(os.listdir(path)):
        if not part.endswith(".csv"):
            continue
        pdf = spark.read.options(**X.CSV_OPTIONS).schema(ranked.schema).csv(
            os.path.join(path, part)).toPandas()
        keys = list(zip(pdf.race_id, pdf.race_rank))
        assert keys == sorted(keys)


def test_card_files_round_trip(spark):
    # Made-up card files with the exported French headers, in two column orders.
    folder = tempfile.mkdtemp(prefix="card-files-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("Nom,Numéro de corde,Cote,Poids,Musique,Âge/Sexe\n"
                'Éclair,1,"3,2",56.5,1a2a,4H\n"Vent, du Sud",2,4.8,57,,3F\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("race_id,Cote,Poids,Nom,Numéro de corde\r\n9,7.5,58,Orage,1\r\n9,NP,59,Brume,2\r\n")
    from furlong.sources.card_files import read_cards
    rows = {r.name: r for r in read_cards(spark, folder).collect()}
    assert set(rows) == {"Éclair", "Vent, du Sud", "Orage", "Brume"}
    assert rows["Éclair"].odds == "3,2" and rows["Vent, du Sud"].form is None
    assert rows["Orage"].race_id == 9 and rows["Brume"].odds == "NP"
    assert rows["Éclair"].race_id == rows["Vent, du Sud"].race_id != 9
    assert (rows["Éclair"].runner_id, rows["Vent, du Sud"].runner_id) == (1, 2)


def test_stray_markup_in_cells():
    cells = "<td>1</td><td>A < B<!-- note --> C</td><td>1a</td><td>4H</td><td>56</td><td>2.0</td>"
    status, rows = extract_runner_rows(f"<![odd section]><table><tr><th>h</th></tr><tr>{cells}</tr></table>")
    assert status == "ok" and rows[0]["name"] == "A < BC"
