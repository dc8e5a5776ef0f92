"""The package reaches the executors once, also when several jobs ask for it together."""

from concurrent.futures import ThreadPoolExecutor

from furlong import session


def test_jobs_side_by_side_ship_the_package_once(spark, monkeypatch):
    added = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda self, path: added.append(path))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(session.ship_package, [spark] * 8))
    assert len(added) == 1
