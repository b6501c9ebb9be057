"""People behind published addresses: from element context, from text lines, merged.

Context rules read the text around each ``mailto:`` anchor and each
obfuscated-address element; line rules read the visible lines around an
address's first mention.  Both are Column expressions; the line rules use a
window over each page's lines (partitioned by page, so one large site never
lands in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.emails import EMAIL_PATTERN, decode_cfemail
from ..functions.phones import PHONE_PATTERN, format_phone
from ..functions.text import utrim
from .pages import once, page_emails, visible_text
from ..functions.phones import phones_in_text

# Role words, matched as whole words in any case.
ROLE_PATTERN = "(?iU)\\b(VD|CEO|CFO|IR|IR-?chef|IR-?kontakt|Investerarrelationer|Finanschef|Kommunikationschef)\\b"
# A name: capitalised words of any script on one line, double names and particles included.
_NAME_WORD = "\\p{Lu}\\p{Ll}+(?:-\\p{Lu}\\p{Ll}+)?"
NAME_PATTERN = f"(?<!\\p{{L}}){_NAME_WORD}(?: (?:(?:af|av|de|van|von) )?{_NAME_WORD})+(?!\\p{{L}})"
# Python's str.istitle(): cased words start upper-case and continue lower-case.
_CASED = "\\p{Lu}\\p{Ll}\\p{Lt}"
TITLE_CASE_PATTERN = f"^[^{_CASED}]*[\\p{{Lu}}\\p{{Lt}}]\\p{{Ll}}*(?:[^{_CASED}]+[\\p{{Lu}}\\p{{Lt}}]\\p{{Ll}}*)*[^{_CASED}]*$"

PERSON_SCHEMA = "struct<email:string,name:string,role:string,phone:string>"


def people_from_context(facts: DataFrame) -> DataFrame:
    """Name, role and phone from the text around each address element, per page and address.

    ``mailto:`` anchors come first, lower-cased; obfuscated addresses follow
    with their case kept.  Per address the first non-empty value of each
    field wins.
    """
    elems = once(facts.select("fetch_id", "email_elems")).select("fetch_id", F.posexplode("email_elems").alias("pos", "e"))
    href = utrim(F.col("e.value"))
    mailto_email = F.substring_index(F.substring(F.lower(href), F.instr(href, ":") + 1, 1 << 30), "?", 1)
    email = F.when(F.col("e.kind") == "mailto", mailto_email).otherwise(decode_cfemail(F.col("e.value")))
    ctx = F.col("e.context")
    order = F.struct(F.when(F.col("e.kind") == "mailto", 0).otherwise(1).alias("k"), F.col("pos"))
    rows = elems.select(
        "fetch_id",
        email.alias("email"),
        order.alias("ord"),
        F.regexp_substr(ctx, F.lit(NAME_PATTERN)).alias("name"),
        F.regexp_substr(ctx, F.lit(ROLE_PATTERN)).alias("role"),
        format_phone(F.regexp_substr(ctx, F.lit(PHONE_PATTERN))).alias("phone"),
    ).where(F.col("email") != "")

    def first(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col("ord")))

    return rows.groupBy("fetch_id", "email").agg(
        F.min("ord").alias("ord"), first("name").alias("name"), first("role").alias("role"), first("phone").alias("phone")
    )


def people_from_lines(facts: DataFrame) -> DataFrame:
    """Name and role from the lines around each address's first mention on a page.

    Pages without an address are dropped before their lines become rows.
    """
    with_address = facts.select("fetch_id", "lines").where(F.array_join("lines", "\n").contains("@"))
    lines = once(with_address).select("fetch_id", F.posexplode("lines").alias("line_no", "line"))
    w = Window.partitionBy("fetch_id").orderBy("line_no")
    nonblank = F.when(F.col("line") != "", F.col("line"))
    titled = F.when(
        (F.length(F.col("line")) - F.length(F.regexp_replace("line", " ", "")) >= 2)
        & (F.length(F.col("line")) - F.length(F.regexp_replace("line", " ", "")) <= 4)
        & F.col("line").rlike(TITLE_CASE_PATTERN),
        F.col("line"),
    )
    with_role = F.when(F.col("line").rlike(ROLE_PATTERN), F.col("line"))
    feats = lines.select(
        "fetch_id",
        "line_no",
        "line",
        # nearest title-case line among the three above
        F.coalesce(F.lag(titled, 1).over(w), F.lag(titled, 2).over(w), F.lag(titled, 3).over(w)).alias("near_title"),
        F.last(nonblank, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_nonblank"),
        F.coalesce(F.lead(with_role, 1).over(w), F.lead(with_role, 2).over(w), F.lag(with_role, 1).over(w)).alias("role"),
    )
    words = F.size(F.split(F.col("prev_nonblank"), "(?U)\\s+"))
    name = F.coalesce(F.col("near_title"), F.when(words.isin(2, 3), F.col("prev_nonblank")))
    hits = feats.select(
        "fetch_id", "line_no", F.explode(F.regexp_extract_all("line", F.lit(EMAIL_PATTERN), 1)).alias("email"),
        name.alias("name"), utrim(F.col("role")).alias("role"),
    )
    return hits.groupBy("fetch_id", "email").agg(
        F.min("line_no").alias("line_no"),
        F.min_by(F.struct("name", "role"), "line_no").alias("p"),
    ).select("fetch_id", "email", "line_no", F.col("p.name").alias("name"), F.col("p.role").alias("role"))


def people_merge(context_people: DataFrame | None, line_people: DataFrame) -> DataFrame:
    """One person per page and lower-cased address; context results, if any, outrank line results field by field.

    The merged person keeps the first entry's spelling of the address.
    """
    lin = line_people.select(
        "fetch_id", "email", "name", "role", F.lit(None).cast("string").alias("phone"),
        F.struct(F.lit(1).alias("src"), F.lit(0).alias("a"), F.col("line_no").alias("b")).alias("rank"),
    )
    both = lin
    if context_people is not None:
        ctx = context_people.select(
            "fetch_id", "email", "name", "role", "phone",
            F.struct(F.lit(0).alias("src"), F.col("ord.k").alias("a"), F.col("ord.pos").alias("b")).alias("rank"),
        )
        both = ctx.unionByName(lin)
    both = both.withColumn("key", F.lower(utrim(F.col("email")))).where(F.col("key") != "")

    def first(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col("rank")))

    return both.groupBy("fetch_id", "key").agg(
        F.min_by("email", "rank").alias("email"),
        first("name").alias("name"),
        first("role").alias("role"),
        first("phone").alias("phone"),
        F.min("rank").alias("rank"),
    )


def contact_facts(facts: DataFrame) -> DataFrame:
    """Parsed pages narrowed to what the contact jobs read: address elements, lines, and the
    page's address and phone sets."""
    narrow = facts.select(
        "fetch_id",
        "email_elems",
        "lines",
        page_emails(F.col("addresses"), F.col("email_elems")).alias("emails"),
        phones_in_text(visible_text(F.col("lines"))).alias("phones"),
    )
    return once(narrow)


def contacts_assemble(facts: DataFrame, merged_people: DataFrame) -> DataFrame:
    """Nested contacts value per HTML page: sorted emails, and phones and people when non-empty.

    ``facts`` are parsed pages or their ``contact_facts``.
    """
    if "emails" in facts.columns:
        base = facts.select("fetch_id", "emails", "phones")
    else:
        base = contact_facts(facts).select("fetch_id", "emails", "phones")
    people = merged_people.groupBy("fetch_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.struct("email", "name", "role", "phone").alias("p")))),
            lambda x: x["p"],
        ).alias("people")
    )
    return base.join(people, "fetch_id", "left").select(
        "fetch_id",
        F.struct(
            F.col("emails").alias("emails"),
            F.when(F.size("phones") > 0, F.col("phones")).alias("phones"),
            F.when(F.size("people") > 0, F.col("people")).alias("people"),
        ).alias("contacts"),
    )
