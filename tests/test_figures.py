"""Key figures from report texts, held against a plain line-by-line reading of the same reports."""

import calendar
import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from sitecorpus.operators import figures as G
from sitecorpus.plans import queries as Q
from sitecorpus.plans.jobs import add_figures

MONTHS = ["jan", "feb", "mar", "apr", "ma[jy]", "jun", "jul", "aug", "sep", "o[kc]t", "nov", "dec"]


def read_period(cell):
    words = re.split(r"[\s–-]+", cell.strip().lower())
    year = int(words[-1]) if re.fullmatch(r"\d{4}", words[-1]) else None
    months = [[i for i, name in enumerate(MONTHS, 1) if re.match(name, w)] for w in words[:-1]]
    if year and words[:-1] in ([], ["helår"], ["full", "year"]):
        first, last = 1, 12
    elif year and len(words) == 2 and re.fullmatch("q[1-4]", words[0]):
        last = 3 * int(words[0][1])
        first = last - 2
    elif year and len(words) == 3 and all(months):
        first, last = months[0][0], months[1][0]
    else:
        return None
    return dt.date(year, first, 1), dt.date(year, last, calendar.monthrange(year, last)[1])


def read_number(cell):
    if not re.search(r"\d", cell):
        return None
    text = re.sub(r"\s", "", cell)
    text = re.sub(r"[.,](\d{3})(?!\d)", r"\1", text)
    value = Decimal(re.search(r"\d+([.,]\d+)?", text)[0].replace(",", "."))
    return -value if text[0] in "-−–—(" else value


def read_reports(reports, labels):
    keys = {}
    for label, key in labels:
        name = label.strip().lower()
        keys[name] = min(key, keys.get(name, key))
    found = {}
    for document, pages in reports:
        for page in pages or []:
            header = None
            for line in (page or "").replace("\r\n", "\n").split("\n"):
                cells = re.split(" {2,}", line.strip(" "))
                if not line.strip():
                    header = None
                elif cells[0].lower() in G.UNITS:
                    header = cells
                elif header:
                    label, unit = cells[0], header[0]
                    parts = re.fullmatch(r"(.*),\s*([^,]+)", label)
                    if parts and parts[2].lower() in G.UNITS:
                        label, unit = parts[1], parts[2]
                    for back in range(1, min(len(cells), len(header))):
                        period, value = read_period(header[-back]), read_number(cells[-back])
                        if period and value is not None and label.strip().lower() in keys:
                            key = (document, keys[label.strip().lower()], *period)
                            # Cells are read from the right here, so a later one of the same line comes first.
                            found.setdefault(key, (cells[0].strip(), value, G.UNITS[unit.lower()][0], unit))
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_a_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    reports, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("report_texts", "metric_labels"))
    found = {
        (r.document_id, r.metric_key, r.period_start, r.period_end): (r.metric_label_raw, r.value_num, r.currency, r.unit_raw)
        for r in Q.figure_extract(spark, folder).collect()
    }
    assert len(found) > 100
    assert found == read_reports(reports.collect(), labels.collect())


PAGE = """Sales rose.
SEK m   Note  Q1 2024   jan–mar 2023  Change, %
Revenue   4   1,162.67   (1 073,5)   8.2
 EARNINGS per share, EUR     0.550    n/a    1
Unknown   1   2   3

Revenue   9   9   9   9"""


def extract(spark, pages, labels=(("Revenue ", "revenue"), ("revenue", "sales"), ("Earnings per share", "eps"))):
    reports = spark.createDataFrame([("d", pages), ("e", None), ("f", [None, ""])], "document_id string, pages array<string>")
    return G.figure_extract(reports, spark.createDataFrame(list(labels), "label string, metric_key string"))


def test_units_notes_and_number_forms(spark):
    rows = {(r.metric_key, str(r.period_end)): (r.metric_label_raw, str(r.value_num.normalize()), r.currency, r.unit_raw) for r in extract(spark, [PAGE, PAGE.replace("1,162", "5")]).collect()}
    assert rows == {
        ("revenue", "2024-03-31"): ("Revenue", "1162.67", "SEK", "SEK m"),
        ("revenue", "2023-03-31"): ("Revenue", "-1073.5", "SEK", "SEK m"),
        ("eps", "2024-03-31"): ("EARNINGS per share, EUR", "5.5E+2", "EUR", "EUR"),
    }


def test_a_rerun_adds_no_figure_twice(spark, tmp_path):
    table = f"{tmp_path}/figures"
    assert add_figures(extract(spark, [PAGE]), table).count() == 3
    assert add_figures(extract(spark, [PAGE]), table).count() == 0
    assert add_figures(extract(spark, [PAGE + "\n\nMEUR  2022\nRevenue  7"]), table).count() == 1
    stored = spark.read.parquet(table)
    assert (stored.count(), stored.select("figure_id").distinct().count()) == (4, 4)


@pytest.fixture(scope="module")
def company_tables(spark):
    """Made-up companies: a and b publish two years, c only one, d nothing."""
    companies = spark.createDataFrame([(1, " A ", "a.test"), (2, "B", "https://b.test"), (3, "C", None), (4, None, "d.test")], "company_id long, name string, website_url string")
    day = lambda n: dt.datetime(2025, 1, n)
    sources = spark.createDataFrame(
        [("s1", None, "https://www.a.test/r", day(1)), ("s2", 2, "https://x.test/", day(2)), ("s3", 3, "https://c.test/", None), ("s4", None, "https://a.test/q", day(3))],
        "source_id string, company_id long, url string, last_fetched_at timestamp",
    )
    person = [("Ir@a.test", "Ann", "IR-chef", None), ("b@a.test", "Bo", "Director", None)]
    contacts = (["ir@a.test"], None, person)
    documents = spark.createDataFrame(
        [("d1", "s1", day(1), "report", "Old", contacts), ("d2", "s1", day(2), "report", "New", None), ("d3", "s2", day(1), "press", "P", None), ("d4", "s3", day(1), None, None, None), ("d5", "gone", day(9), "report", "X", None)],
        "document_id string, source_id string, created_at timestamp, doc_type string, title string, "
        "contacts struct<emails:array<string>,phones:array<string>,people:array<struct<email:string,name:string,role:string,phone:string>>>",
    )
    year = lambda y: (dt.date(y, 1, 1), dt.date(y, 12, 31))
    rows = [("d1", 2023, 100, "SEK m"), ("d1", 2024, 110, "MSEK"), ("d2", 2024, 150_000, "tkr"), ("d3", 2023, 10, "kr"), ("d3", 2024, 15, "kr"), ("d4", 2023, -5, "kr"), ("d4", 2024, 5, "kr"), ("d5", 2024, 1, "kr")]
    figures = spark.createDataFrame(
        [(d, "revenue", *year(y), Decimal(v), "SEK", u) for d, y, v, u in rows],
        "document_id string, metric_key string, period_start date, period_end date, value_num decimal(38,10), currency string, unit_raw string",
    )
    return figures, documents, sources, companies


def test_growth_ranks_companies(company_tables):
    rows = {r.company_id: (int(r.value), int(r.previous), r.growth, r["rank"]) for r in G.company_growth(*company_tables).collect()}
    assert rows == {1: (150_000_000, 100_000_000, 0.5, 1), 2: (15, 10, 0.5, 1), 3: (5, -5, None, None)}


def test_growth_compares_the_same_months(spark, company_tables):
    """Made-up figures: odd units keep their row without a value, missing metrics and currencies have none."""
    month = lambda y, m, last: (dt.date(y, m, 1), dt.date(y, m, last))
    quarter = lambda y: (dt.date(y, 1, 1), dt.date(y, 3, 31))
    rows = [
        ("revenue", *month(2023, 2, 28), 4, "SEK", "kr"), ("revenue", *month(2024, 2, 29), 5, "SEK", "kr"), ("revenue", *month(2022, 3, 31), 3, "SEK", "kr"),
        ("revenue", *quarter(2024), 9, "SEK", "kr"), ("revenue", *month(2023, 3, 31), 3, "EUR", "kr"), ("revenue", *month(2026, 2, 28), 7, "SEK", "kr"),
        ("ebit", *quarter(2023), 1, "SEK", "dozen"), ("ebit", *quarter(2024), 2, "SEK", "kr"), ("ebit", *quarter(2025), 3, "SEK", "dozen"),
        (None, *quarter(2023), 1, "SEK", "kr"), (None, *quarter(2024), 2, "SEK", "kr"), ("eps", *quarter(2023), 1, None, "kr"), ("eps", *quarter(2024), 2, None, "kr"),
    ]
    figures = spark.createDataFrame([("d1", *r[:3], Decimal(r[3]), *r[4:]) for r in rows] * 2, company_tables[0].schema)
    found = {(r.metric_key, str(r.period_end)): tuple(v if v is None else float(v) for v in (r.value, r.previous, r.growth, r["rank"])) for r in G.company_growth(figures, *company_tables[1:]).collect()}
    assert found == {
        ("revenue", "2024-02-29"): (5, 4, 0.25, 1),
        ("ebit", "2024-03-31"): (2, None, None, None),
        ("ebit", "2025-03-31"): (None, 2, None, None),
    }


def test_a_repeated_report_gives_each_figure_once(spark):
    reports = spark.createDataFrame([("d", [PAGE]), ("d", [PAGE]), ("e", [PAGE])], "document_id string, pages array<string>")
    labels = spark.createDataFrame([("revenue", None), ("earnings per share", "eps")], "label string, metric_key string")
    rows = sorted((r.document_id, r.metric_key or "", str(r.period_end)) for r in G.figure_extract(reports, labels).collect())
    assert rows == [(d, *figure) for d in "de" for figure in (("", "2023-03-31"), ("", "2024-03-31"), ("eps", "2024-03-31"))]


def test_profile_has_every_company(company_tables):
    rows = {r.company_id: r for r in G.company_profile(*company_tables).collect()}
    assert tuple(rows[1])[1:4] == ("A", 2, 2)
    assert (rows[1].last_fetched_at.day, rows[1].report_id, rows[1].report_title) == (3, "d2", "New")
    assert (int(rows[1].revenue), rows[1].currency, rows[1].revenue_year, rows[1].ir_emails) == (150_000_000, "SEK", 2024, ["ir@a.test"])
    assert tuple(rows[4])[1:] == (None, 0, 0, None, None, None, None, None, None, [])
    assert rows[2].report_id is None and rows[3].documents == 1
