"""The employer join keeps every matching pair, also of a dominant employer."""

from __future__ import annotations

from hirelake.operators.reports import join_employers


def test_join_employers_with_a_dominant_key(spark):
    # Made-up skewed rows: employer 1 holds half of all vacancies; some have none or an unknown one.
    vacancies = [(i, 1 if i % 2 == 0 else (None if i % 7 == 3 else i % 40)) for i in range(4000)]
    names = {k: f"name {k}" for k in range(30)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = join_employers(spark.createDataFrame(vacancies, "vac_id long, employer_id long"),
                             spark.createDataFrame(list(names.items()), "employer_id long, empl_name string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.vac_id, r.empl_name) for r in got) == [(v, names[e]) for v, e in vacancies if e in names]
