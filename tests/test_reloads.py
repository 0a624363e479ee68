"""Loads over changed inputs, successive loads and unusable responses, on small tables made up for the test."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import DataFrameWriter

from hirelake.operators.loads import crawl_changes
from hirelake.operators.rates import MissingCurrencyError, check_currencies_known
from hirelake.plans import employers as employer_jobs, loads, rates, reports
from hirelake.schemas import TABLE_SCHEMAS
from hirelake.sources.landed import parse_pages
from hirelake.streaming.pages import stream_employer_pages

AT = datetime.datetime(2026, 1, 1)


def put(spark, folder, table, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def employer_page(fetch_id, *ids):
    items = [{"id": str(i), "name": f"Company {i}", "alternate_url": f"https://jobs.example/employer/{i}"} for i in ids]
    return (fetch_id, f"text={fetch_id}", 0, AT, 200, json.dumps({"items": items, "pages": 1}))


def vacancy_page(fetch_id, *ids):
    items = [{"id": str(i), "name": f"Job {i}", "alternate_url": f"https://jobs.example/vacancy/{i}",
              "area": {"name": "Town"}, "salary": None} for i in ids]
    return (fetch_id, "7", fetch_id, AT, 200, json.dumps({"items": items, "pages": 9}))


def test_replaced_input_gives_new_rows(spark, tmp_path):
    for n in (2, 5):
        put(spark, tmp_path, "employer_pages", [employer_page(1, *range(n))])
        assert loads.load_employers(spark, str(tmp_path), str(tmp_path / "store")).count() == n


@pytest.mark.parametrize("job", [loads.append_records, loads.upsert_vacancy_crawl])
def test_second_crawl_builds_on_the_first(spark, tmp_path, job):
    put(spark, tmp_path, "employers", [(1, 7, "Company", "https://jobs.example/employer/7")])
    put(spark, tmp_path, "exchange_rate", [("RUR", 1.0)])
    old = {"vac_id": 5, "vac_outid": 50, "vac_name": "Old", "employer_id": 99, "vac_url": "https://jobs.example/vacancy/50"}
    put(spark, tmp_path, "vacancies", [tuple(old.get(f.name) for f in TABLE_SCHEMAS["vacancies"])])
    for page in (vacancy_page(1, 51, 52), vacancy_page(2, 52, 53)):
        put(spark, tmp_path, "vacancy_pages", [page])
        rows = job(spark, str(tmp_path), str(tmp_path / "store")).collect()
    assert {r.vac_outid for r in rows} == {50, 51, 52, 53}
    assert len({r.vac_id for r in rows}) == len({r.vac_url for r in rows}) == len(rows) == 4


def test_only_one_whole_json_document_is_usable(spark):
    good = '{"items": [{"id": "1"}]}'
    bodies = [good, f"{good} trailing", good + good, good.replace('"', "'"), f" {good}\n", good[:-2], "", None, f"{good},"]
    rows = spark.createDataFrame([(i, "k", i, AT, 200, b) for i, b in enumerate(bodies)], TABLE_SCHEMAS["vacancy_pages"])
    assert {r.fetch_id for r in parse_pages(rows).where("usable").collect()} == {0, 4}


def test_stream_of_unusable_responses_publishes_an_empty_table(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([(1, "k", 0, AT, 502, "<html>")], TABLE_SCHEMAS["employer_pages"]).write.parquet(landing)
    assert stream_employer_pages(spark, landing, str(tmp_path / "store")).count() == 0


def test_stream_keeps_published_keys(spark, tmp_path):
    landing, seen = str(tmp_path / "landing"), {}
    for n, ids in enumerate([(5, 9), (2, 5, 7), (9,)]):
        page = spark.createDataFrame([employer_page(n, *ids)], TABLE_SCHEMAS["employer_pages"])
        page.coalesce(1).write.mode("append").parquet(landing)
        rows = stream_employer_pages(spark, landing, str(tmp_path / "store")).collect()
        keys = {r.employer_outid: r.employer_id for r in rows}
        assert seen.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(keys) + 1)) and set(ids) <= set(keys)
        seen = keys


def test_stream_takes_in_files_that_landed_together_at_once(spark, tmp_path):
    pages = spark.createDataFrame([employer_page(n, n) for n in range(6)], TABLE_SCHEMAS["employer_pages"])
    pages.repartition(6, "fetch_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "landing"))
    assert stream_employer_pages(spark, str(tmp_path / "landing"), str(tmp_path / "store")).count() == 6
    batches = (tmp_path / "store" / "progress" / "employer_pages" / "commits").glob("[0-9]*")
    assert len(list(batches)) == 1


def test_upsert_copies_whole_records_twice_at_most(spark, tmp_path, monkeypatch):
    put(spark, tmp_path, "employers", [(1, 7, "Company", "https://jobs.example/employer/7")])
    put(spark, tmp_path, "exchange_rate", [("RUR", 1.0)])
    put(spark, tmp_path, "vacancies", [])
    put(spark, tmp_path, "vacancy_pages", [vacancy_page(1, 51, 52)])
    copied, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        if "vac_requirements" in writer._df.columns and not path.startswith(str(tmp_path)):
            copied.append(path)
        return write(writer, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    assert loads.upsert_vacancy_crawl(spark, str(tmp_path), str(tmp_path / "store")).count() == 2
    assert 1 <= len(copied) <= 2


def test_every_missing_currency_is_named(spark):
    codes = [f"C{i:02}" for i in range(70)]
    with pytest.raises(MissingCurrencyError) as error:
        check_currencies_known(spark.createDataFrame([(c,) for c in codes], "sal_currency string"),
                               spark.createDataFrame([("RUR",)], "cur_code string"))
    assert all(c in str(error.value) for c in codes)


def test_change_of_a_record_shared_by_two_employers_does_not_depend_on_row_order(spark):
    fields = "employer_id long, vac_outid long, vac_name string, vac_url string, sal_from double, sal_to double, " \
             "sal_currency string, sal_gross boolean, area_name string, address string, vac_requirements string"
    stored = spark.createDataFrame([(1, 50, "Job", *[None] * 8)], fields)
    for order in ((1, 2), (2, 1)):
        rows = [(e, 50, "Job", *[None] * 8, AT, 1, 0) for e in order]
        crawl = spark.createDataFrame(rows, fields + ", fetched_at timestamp, fetch_id long, pos int").coalesce(1)
        assert [r.change for r in crawl_changes(crawl, stored).collect()] == ["same"]


def test_reports_read_published_rates(spark, tmp_path):
    job = {"vac_id": 1, "vac_outid": 1, "vac_name": "Job", "employer_id": 1, "sal_from": 1000.0, "sal_currency": "USD"}
    put(spark, tmp_path, "vacancies", [tuple(job.get(f.name) for f in TABLE_SCHEMAS["vacancies"])])
    put(spark, tmp_path, "exchange_rate", [("USD", 0.5)])
    body = json.dumps({"currency": [{"code": "USD", "rate": 0.25}]})
    put(spark, tmp_path, "currency_dicts", [tuple({"fetch_id": 1, "fetched_at": AT, "http_status": 200, "body": body}.get(f.name)
                                                  for f in TABLE_SCHEMAS["currency_dicts"])])
    data, store = str(tmp_path), str(tmp_path / "store")
    before = reports.average_income(spark, data, store).first()[0]
    rates.refresh_exchange_rates(spark, data, store)
    after = reports.average_income(spark, data, store).first()[0]
    assert after == 2 * before == rates.reprice_and_average(spark, data).first()[0]
    assert reports.average_income(spark, data).first()[0] == before


def employers_and_vacancies(spark, folder, employers, vacancies):
    put(spark, folder, "employers", employers)
    put(spark, folder, "exchange_rate", [("RUR", 1.0)])
    put(spark, folder, "vacancies", [tuple(v.get(f.name) for f in TABLE_SCHEMAS["vacancies"]) for v in vacancies])


def test_each_selection_reports_its_own_load(spark, tmp_path):
    put(spark, tmp_path, "employer_pages", [employer_page(1, 7, 8)])
    put(spark, tmp_path, "exchange_rate", [("RUR", 1.0)])
    put(spark, tmp_path, "vacancy_pages", [vacancy_page(1, 51, 52), vacancy_page(2, 53)])
    counts = [[(r.empl_name, r.vacancy_count) for r in loads.reload_employer_selection(
        spark, str(tmp_path), [term], str(tmp_path / "store")).collect()] for term in ("y 7", "y 8", "Y 7")]
    assert counts == [[("Company 7", 3)], [], [("Company 7", 3)]]
    assert reports.company_vacancy_counts(spark, str(tmp_path), str(tmp_path / "store")).first().vacancy_count == 3


def test_merged_crawl_keeps_keys(spark, tmp_path):
    employers_and_vacancies(spark, tmp_path, [(i, 7, "Company", "https://jobs.example/employer/7") for i in (1, 2)], [
        {"vac_id": 1, "vac_outid": 51, "vac_name": "a", "employer_id": 1}, {"vac_id": 2, "vac_outid": 51, "vac_name": "b", "employer_id": 2},
        {"vac_id": 3, "vac_outid": 52, "vac_name": "c", "employer_id": 2}, {"vac_id": 4, "vac_outid": 60, "vac_name": "d"}])
    page = json.dumps({"items": [{"id": i, "name": f"Job {i}"} for i in (51, 52, 53)], "pages": 1})
    put(spark, tmp_path, "vacancy_pages", [(1, "7", 0, AT, 200, page)])
    runs = [sorted((r.vac_outid, r.employer_id, r.vac_id, r.vac_name) for r in loads.upsert_vacancy_crawl(
        spark, str(tmp_path), str(tmp_path / "store")).collect() if r.vac_outid < 60) for _ in range(2)]
    assert runs[0] == runs[1]
    assert [r[:3] for r in runs[0]] == [(51, 1, 1), (51, 2, 2), (52, 1, 5), (52, 2, 3), (53, 1, 6), (53, 2, 7)]
    # With employer 2 alone, its own row gives the key of 51, and the only crawled row of an id takes over any stored key.
    put(spark, tmp_path, "employers", [(2, 7, "Company", "https://jobs.example/employer/7"), (1, 8, "Other", None)])
    put(spark, tmp_path, "vacancies", [tuple(v.get(f.name) for f in TABLE_SCHEMAS["vacancies"]) for v in [
        {"vac_id": 1, "vac_outid": 51, "vac_name": "a", "employer_id": 1}, {"vac_id": 2, "vac_outid": 51, "vac_name": "b", "employer_id": 2},
        {"vac_id": 3, "vac_outid": 52, "vac_name": "c", "employer_id": 1}]])
    assert {(r.vac_outid, r.vac_id) for r in loads.upsert_vacancy_crawl(spark, str(tmp_path)).collect()} == {(51, 2), (52, 3), (53, 4)}


def test_a_crawl_is_appended_once(spark, tmp_path):
    employers_and_vacancies(spark, tmp_path, [(1, 7, "Company", "https://jobs.example/employer/7")], [{"vac_id": 9, "vac_outid": 1, "vac_name": "a"}])
    put(spark, tmp_path, "vacancy_pages", [(1, "7", 0, AT, 200, json.dumps({"items": [{"id": 51, "name": "no link"}]}))])
    for _ in range(2):
        rows = loads.append_records(spark, str(tmp_path), str(tmp_path / "store")).collect()
        assert sorted((r.vac_id, r.vac_outid) for r in rows) == [(9, 1), (10, 51)]


def test_jobs_use_published_tables(spark, tmp_path):
    employers_and_vacancies(spark, tmp_path, [(1, 7, "Company", "https://jobs.example/employer/7")], [
        {"vac_id": 1, "vac_outid": 51, "vac_name": "a", "sal_currency": "BYR"}])
    put(spark, tmp_path, "vacancy_pages", [(1, "7", 0, AT, 200, json.dumps(
        {"items": [{"id": 51, "name": "b", "salary": {"from": 10, "currency": "RUR", "gross": False}}]}))])
    put(spark, tmp_path, "currency_dicts", [(1, AT, json.dumps({"currency": [{"code": "RUR", "rate": 2}]}))])
    data, store = str(tmp_path), str(tmp_path / "store")
    with pytest.raises(MissingCurrencyError, match="BYR"):
        rates.reprice_vacancies(spark, data, store)
    loads.load_vacancies(spark, data, store)
    assert [tuple(r) for r in rates.reprice_vacancies(spark, data, store).collect()] == [(1, "RUR", 2.0, 5.0)]
    assert employer_jobs.validate_stored_tables(spark, data, store).count() == 0


def test_merge_repeated_employers(spark, tmp_path):
    employers_and_vacancies(spark, tmp_path, [(3, 7, "Late", None), (2, 7, "First", None), (4, 8, "Late", None), (5, 7, None, None)], [
        {"vac_id": i, "vac_outid": 1, "vac_name": "a", "employer_id": e} for i, e in enumerate([2, 3, 3, 4, 5, None, 77])])
    data, store = str(tmp_path), str(tmp_path / "store")
    want = [(0, 1, 2, 7, "First"), (1, 1, 2, 7, "First"), (2, 1, 2, 7, "First"), (3, 1, 4, 8, "Late"), (4, 1, 2, 7, "First"),
            (5, 1, None, None, None), (6, 1, 77, None, None)]
    for _ in range(2):
        assert sorted(map(tuple, loads.merge_repeated_employers(spark, data, store).collect())) == want
        assert employer_jobs.repeated_employer_outids(spark, data, store).count() == 0
    assert employer_jobs.repeated_employer_outids(spark, data).count() == 1


def test_reports_of_a_rebuild(spark, tmp_path):
    put(spark, tmp_path, "employer_pages", [employer_page(1, 7, 8)])
    put(spark, tmp_path, "currency_dicts", [(1, AT, json.dumps({"currency": [{"code": "RUR", "rate": 1}]}))])
    item = lambda i, pay: {"id": i, "name": "Python", "salary": pay and {"to": pay, "currency": "RUR", "gross": False}}
    page = lambda n, key, *items: (n, key, 0, AT, 200, json.dumps({"items": items, "pages": 1}))
    put(spark, tmp_path, "vacancy_pages", [page(1, "7", item(1, 30), item(2, 10)), page(2, "8", item(1, 30), item(3, None))])
    got = {}
    for r in loads.rebuild_and_report(spark, str(tmp_path), str(tmp_path / "store")).orderBy("report", "n").collect():
        got.setdefault(r.report, []).append((r.n, r.empl_name, r.value))
    ranked = [(1, "Company 7", 30.0), (2, "Company 8", 30.0), (3, "Company 7", 10.0), (4, "Company 8", 0.0)]
    assert got == {"company_vacancy_counts": [(1, "Company 7", 2.0), (2, "Company 8", 2.0)], "all_vacancies": ranked,
                   "average_income": [(1, None, 70 / 3)], "above_average_vacancies": ranked[:2], "keyword_vacancies": ranked}
