"""Key figures from the tables in report texts, and what follows from them for each company.

A table is a block of lines whose first line starts with a unit and names
periods.  Pages are cut into such tables with patterns, so one page never
needs more than its own row and no step keeps an order between rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utrim
from .companies import contact_directory, document_companies, source_companies
from .ingest import stable_id

#: Units as printed, in lower case, with the currency and the number of its whole units.
UNITS = {
    "msek": ("SEK", 1_000_000),
    "mkr": ("SEK", 1_000_000),
    "sek m": ("SEK", 1_000_000),
    "tsek": ("SEK", 1_000),
    "tkr": ("SEK", 1_000),
    "meur": ("EUR", 1_000_000),
    "eur m": ("EUR", 1_000_000),
    "kr": ("SEK", 1),
    "sek": ("SEK", 1),
    "eur": ("EUR", 1),
}
#: First letters of month names, Swedish and English.
MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "maj": 5, "may": 5, "jun": 6, "jul": 7, "aug": 8, "sep": 9, "okt": 10, "oct": 10, "nov": 11, "dec": 12}

_UNIT = "|".join(UNITS)
_TABLE_START = f"(?im)^(?=[ \\t]*(?:{_UNIT})(?:  |\\s*$))"
_CELL_GAP = " {2,}"
_MONTH_RANGE = f"^({'|'.join(MONTHS)})\\p{{L}}*\\.?\\s*[-–—]\\s*({'|'.join(MONTHS)})\\p{{L}}*\\.?\\s+(\\d{{4}})$"
_QUARTER = "^q([1-4])\\s+(\\d{4})$"
_YEAR = "^(?:helår(?:et)?\\s+|full[ -]year\\s+)?(\\d{4})$"
_LABEL_UNIT = f"(?i),\\s*({_UNIT})$"
_DECIMAL = "decimal(38,10)"


def _lookup(values: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(v) for pair in values.items() for v in pair]), F.lower(key))


def period_of(cell: Column) -> Column:
    """The first and last month of a printed period as ``struct(first, last)``, NULL for other words."""
    text = F.lower(utrim(F.regexp_replace(cell, "(?U)\\s+", " ")))
    part = lambda pattern, i: F.regexp_extract(text, pattern, i)
    months = lambda year, first, last: F.struct(F.make_date(year.try_cast("int"), first, F.lit(1)).alias("first"), F.make_date(year.try_cast("int"), last, F.lit(1)).alias("last"))
    quarter = part(_QUARTER, 1).try_cast("int")
    return (
        F.when(text.rlike(_MONTH_RANGE), months(part(_MONTH_RANGE, 3), _lookup(MONTHS, part(_MONTH_RANGE, 1)), _lookup(MONTHS, part(_MONTH_RANGE, 2))))
        .when(text.rlike(_QUARTER), months(part(_QUARTER, 2), quarter * 3 - 2, quarter * 3))
        .when(text.rlike(_YEAR), months(part(_YEAR, 1), F.lit(1), F.lit(12)))
    )


def printed_number(cell: Column) -> Column:
    """The number in a table cell, NULL without digits.

    White space groups digits, and so does a comma or point before exactly
    three; any other is the decimal sign.  A leading minus, dash or
    parenthesis makes the number negative.
    """
    text = F.regexp_replace(cell, "(?U)\\s", "")
    digits = F.regexp_extract(F.regexp_replace(text, "[.,](?=\\d{3}(?!\\d))", ""), "\\d+(?:[.,]\\d+)?", 0)
    value = F.replace(digits, F.lit(","), F.lit(".")).try_cast(_DECIMAL)
    return F.when(text.rlike("^[-−–—(]"), -value).otherwise(value)


def report_tables(reports: DataFrame) -> DataFrame:
    """``document_id, place, lines``: the tables of key figures of each report, in order."""
    pages = reports.select("document_id", F.posexplode("pages").alias("page", "text"))
    blocks = F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\\n\\s*\\n")
    blocks = pages.select("document_id", "page", F.posexplode(blocks).alias("block", "text"))
    parts = blocks.select("document_id", "page", "block", F.posexplode(F.split("text", _TABLE_START)).alias("part", "text"))
    tables = parts.where(F.col("text").rlike(_TABLE_START))
    return tables.select("document_id", F.struct("page", "block", "part").alias("place"), F.split(F.trim("text"), "\\n").alias("lines"))


def figure_extract(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Every key figure printed in the tables of ``reports``: one row per document, metric and period.

    ``labels`` names the metrics.  Of a figure that is printed several times
    the first counts.  Values aren't converted; ``unit_raw`` is the label's own
    unit or else the table's.
    """
    header = F.split(F.trim(F.col("lines")[0]), _CELL_GAP)
    rows = report_tables(reports).select("document_id", "place", header.alias("header"), F.posexplode("lines").alias("line", "text")).where("line > 0")
    cells = F.split(F.trim("text"), _CELL_GAP)
    rows = rows.select("document_id", "place", "line", "header", cells.alias("cells")).where(F.size("cells") > 1)
    values = rows.select("document_id", "place", "line", "header", utrim(F.col("cells")[0]).alias("metric_label_raw"), F.size("cells").alias("n"), F.posexplode("cells").alias("at", "cell"))
    # Both lines end at the same column, so cells are matched from the right; the first of each is no value.
    above = F.size("header") - F.col("n") + F.col("at")
    matched = values.where((F.col("at") > 0) & (above > 0)).withColumns({"period": period_of(F.get("header", above)), "value_num": printed_number(F.col("cell"))})
    own_unit = F.regexp_extract("metric_label_raw", _LABEL_UNIT, 1)
    named = matched.where("period is not null and value_num is not null").select(
        "document_id", "metric_label_raw", "value_num",
        F.col("period.first").alias("period_start"), F.last_day("period.last").alias("period_end"),
        F.when(own_unit != "", own_unit).otherwise(F.col("header")[0]).alias("unit_raw"),
        F.lower(utrim(F.regexp_replace("metric_label_raw", _LABEL_UNIT, ""))).alias("label"),
        F.struct("place", "line", "at").alias("order"),
    )
    keys = labels.groupBy(F.lower(utrim(F.col("label"))).alias("label")).agg(F.min("metric_key").alias("metric_key"))
    # A document's figures are sorted as a whole: they move once, and joins by document find them in place.
    figure = ["metric_key", "period_start", "period_end"]
    sorted_figures = Window.partitionBy("document_id").orderBy(*figure, "order")
    before = F.struct(*[F.lag(c).over(sorted_figures) for c in figure])
    first = named.join(keys, "label").withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct(*figure)))
    currency = _lookup({unit: currency for unit, (currency, _) in UNITS.items()}, F.col("unit_raw"))
    return first.select("document_id", "metric_key", "metric_label_raw", "period_start", "period_end", "value_num", currency.alias("currency"), "unit_raw")


def figure_rows(extracted: DataFrame) -> DataFrame:
    """Extracted figures as rows of the figures table, with ids that follow from document, metric and period."""
    key = stable_id("document_id", "metric_key", F.col("period_start").cast("string"), F.col("period_end").cast("string"))
    return extracted.select(key.alias("figure_id"), "*")


def whole_units(figures: DataFrame) -> DataFrame:
    """``figures`` with ``value_num`` in whole units of its currency."""
    factor = _lookup({unit: factor for unit, (_, factor) in UNITS.items()}, F.col("unit_raw"))
    return figures.withColumn("value_num", (F.col("value_num") * factor).cast(_DECIMAL))


def company_growth(figures: DataFrame, documents: DataFrame, sources: DataFrame, companies: DataFrame) -> DataFrame:
    """Every key figure of each company against the same months a year earlier, and the companies' rank by growth.

    ``figures`` are those of ``figure_extract``.  A company's newest document
    decides what a figure is.  Without a positive earlier value there is no
    growth and no rank.
    """
    owned = whole_units(figures).join(documents.select("document_id", "created_at"), "document_id").join(
        document_companies(documents, sources, companies), "document_id"
    )
    newest = F.struct(-F.unix_micros("created_at"), F.col("document_id"))
    key = ["company_id", "metric_key", "currency", "period_start", "period_end"]
    current = owned.dropna(subset=key).groupBy(*key).agg(F.min_by("value_num", newest).alias("value"))
    # Periods are whole months: those of equal length that end 12 months apart are the same months of two years.
    month = lambda day: F.year(day) * 12 + F.month(day)
    length = month("period_end") - month("period_start")
    year_before = Window.partitionBy(*key[:3], length).orderBy(month("period_end")).rangeBetween(-12, -12)
    compared = current.withColumn("earlier", F.first(F.struct("value")).over(year_before)).where("earlier is not null")
    growth = F.when(F.col("previous") > 0, F.round(F.col("value").cast("double") / F.col("previous").cast("double") - 1, 6))
    compared = compared.withColumn("previous", F.col("earlier.value")).withColumn("growth", growth)
    order = Window.partitionBy("metric_key", "period_start", "period_end", "currency").orderBy(F.desc_nulls_last("growth"))
    rank = F.when(F.col("growth").isNotNull(), F.rank().over(order))
    return compared.select("company_id", "metric_key", "period_start", "period_end", "currency", "value", "previous", "growth", rank.alias("rank"))


def company_profile(figures: DataFrame, documents: DataFrame, sources: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company: its sources and documents, newest report, latest annual revenue and investor contacts."""
    owners = source_companies(sources, companies)
    fetched = owners.join(sources.select("source_id", "last_fetched_at"), "source_id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("sources"), F.max("last_fetched_at").alias("last_fetched_at")
    )
    newest = F.struct(-F.unix_micros("created_at"), F.col("document_id"))
    held = documents.select("document_id", "source_id", "created_at", "doc_type", "title").join(owners, "source_id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min_by(F.struct("document_id", "title"), F.when(F.col("doc_type") == "report", newest)).alias("report"),
    )
    full_year = (F.dayofyear("period_start") == 1) & (F.month("period_end") == 12) & (F.year("period_start") == F.year("period_end"))
    annual = whole_units(figures.where((F.col("metric_key") == "revenue") & full_year)).join(documents.select("document_id", "source_id", "created_at"), "document_id")
    latest = F.struct(-F.year("period_end"), newest)
    revenue = annual.join(owners, "source_id").groupBy("company_id").agg(F.min_by(F.struct("value_num", "currency", F.year("period_end").alias("year")), latest).alias("r"))
    contacts = contact_directory(documents, sources, companies).where(F.col("role").rlike("(?iU)\\b(?:IR|Investerarrelationer)\\b"))
    emails = contacts.select("email", F.explode("company_ids").alias("company_id")).groupBy("company_id").agg(F.sort_array(F.collect_set("email")).alias("ir_emails"))
    profile = companies.select("company_id", utrim(F.col("name")).alias("name"))
    for part in (fetched, held, revenue, emails):
        profile = profile.join(part, "company_id", "left")
    return profile.select(
        "company_id", "name", F.coalesce("sources", F.lit(0)).alias("sources"), F.coalesce("documents", F.lit(0)).alias("documents"), "last_fetched_at",
        F.col("report.document_id").alias("report_id"), F.col("report.title").alias("report_title"),
        F.col("r.value_num").alias("revenue"), F.col("r.currency").alias("currency"), F.col("r.year").alias("revenue_year"),
        F.coalesce("ir_emails", F.array().cast("array<string>")).alias("ir_emails"),
    )
