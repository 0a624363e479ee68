"""The command line lists every job and runs one."""

from __future__ import annotations

from hirelake.__main__ import available_jobs


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("all_vacancies", "load_vacancies", "ingest_vacancies", "reprice_vacancies", "wrap_text",
                 "income_by_area", "validate_stored_tables"):
        assert name in jobs
    assert "publish" not in jobs and "open_store" not in jobs
