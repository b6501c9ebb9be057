"""Personal data and secrets in texts: fixed forms, and more identifiers learned from the words before them.

Email and IP addresses, card and phone numbers have a fixed form, and so have many tokens and keys.  The words
that often stand before them are patterns, such as "call me on": a pattern is
trusted as far as known identifiers follow it, out of all its occurrences in
the corpus.  What else follows a trusted pattern is taken as an identifier of
the same kind, which in turn raises trust in other patterns before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecorpus.llm.common import broadcast_if_small, content_key, pieces, store, table

EMAIL, IP, CARD, PHONE, SECRET = "email", "ip", "card", "phone", "secret"
#: Kinds of personal data, and all kinds with a fixed form.
KINDS = (EMAIL, IP, CARD, PHONE)
FIXED_KINDS = (*KINDS, SECRET)
#: A word with digits that has none of the fixed forms, with the groups of digits that follow it.
OTHER = "other"
#: Possessive quantifiers, and starts only where a run of characters starts, keep searches of long texts linear.
FORMS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
    # Tokens and keys in hexadecimal digits, of 128 bits or more.
    SECRET: r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])",
    OTHER: r"(?<![A-Za-z0-9._/@+-])(?:\((?=[0-9]++\)))?(?=[A-Za-z._/@+-]*+[0-9])[A-Za-z0-9._/@+-]++"
    r"(?:(?:(?<=[0-9])\)?[ -]?\(?|(?<=[0-9])\)[.])(?![0-9]++(?:\.[0-9]++){3})[0-9]++(?:[.-][0-9]++)*+(?![A-Za-z0-9_/@+%-]))*+",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Stands around matches while a text is cut up; another character, which no form accepts either, replaces it in texts.
MARK, MARK_IN_TEXT = "\ue000", "\ue001"
CONTEXT_WORDS = 3
#: Context words are runs of letters or of digits, so that a word ends where an identifier begins, as in "mail:a@b.se".
BETWEEN_CONTEXT_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: The last words of a text read backwards.
LAST_WORDS = rf"^(?:[^\p{{L}}\p{{M}}\p{{N}}]*+(?:[\p{{L}}\p{{M}}]++|\p{{N}}++)){{0,{CONTEXT_WORDS}}}"


def _context_words(text: Column) -> Column:
    # Blanks around digits are much cheaper than looking for the ends of letters and digits at every character.
    return pieces(F.regexp_replace(F.lower(text), r"\p{N}++", " $0 "), BETWEEN_CONTEXT_WORDS)


def _cut(text: Column, kind: str) -> Column:
    """The text cut at the matches of a form: gaps at even places, matches at odd ones.

    Of a gap only the length and the last words are kept.
    """
    sign = text.contains("@") if kind == EMAIL else text.contains("+") if kind == PHONE else text.rlike("[0-9A-Fa-f]{32}" if kind == SECRET else "[0-9]")
    parts = F.split(F.regexp_replace(text, F.lit(FORMS[kind]), F.lit(f"{MARK}$0{MARK}")), MARK)

    def described(part: Column, i: Column) -> Column:
        last = F.reverse(F.regexp_extract(F.reverse(part), LAST_WORDS, 0))
        kept = F.when(i % 2 == 1, part).otherwise(F.array_join(_context_words(last), " "))
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(part).alias("length"), kept.alias("part"))

    none = F.array().cast("array<struct<kind:string,i:int,length:int,part:string>>")
    return F.when(sign & text.rlike(FORMS[kind]), F.transform(parts, described)).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_valid() -> Column:
    """Whether a match (``kind``, ``match``) passes the checks of its kind."""
    digits = _digits(F.col("match"))
    n = F.length(digits)
    return (
        F.when(F.col("kind") == IP, F.col("match").rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$"))
        .when(F.col("kind") == CARD, n.between(16, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == PHONE, n.between(8, 15))
        .otherwise(True)
    )


def find_spans(docs: DataFrame) -> DataFrame:
    """All matches in ``docs`` (``doc``, ``text``): ``doc``, ``kind``, ``start``, ``end``, ``match`` and ``before``.

    ``before`` holds the last words before the match, lower-cased.  Words of
    the kind ``other`` that overlap a fixed form are left out.
    """
    safe = F.when(F.col("text").contains(MARK), F.translate("text", MARK, MARK_IN_TEXT)).otherwise(F.col("text"))
    # Every form has a digit or an at sign.
    safe = docs.where(F.col("text").contains("@") | F.col("text").rlike("[0-9]")).select("doc", safe.alias("text"))
    cut = safe.select("doc", F.inline(F.flatten(F.array(*[_cut(F.col("text"), k) for k in FORMS]))))
    # Rows repeated in the input give the same parts; each counts once.
    cut = cut.repartition("doc").dropDuplicates(["doc", "kind", "i"])
    along = Window.partitionBy("doc", "kind").orderBy("i")
    placed = cut.withColumn("end", F.sum("length").over(along)).withColumn("gap", F.lag("part").over(along))
    spans = placed.where("i % 2 = 1").withColumnRenamed("part", "match").where(_is_valid())
    spans = spans.select("doc", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "match", F.col("gap").alias("before"))
    fixed = F.col("kind") != OTHER
    forward = Window.partitionBy("doc").orderBy("start", ~fixed).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("doc").orderBy(F.col("start").desc(), ~fixed).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.withColumn("fixed_end", F.max(F.when(fixed, F.col("end"))).over(forward))
    spans = spans.withColumn("fixed_start", F.min(F.when(fixed, F.col("start"))).over(backward))
    apart = (F.coalesce("fixed_end", F.lit(0)) <= F.col("start")) & (F.coalesce("fixed_start", F.col("end")) >= F.col("end"))
    return spans.where(fixed | apart).drop("fixed_end", "fixed_start")


def _patterns() -> Column:
    """The last word of ``before``, the last two and so on, each as a pattern."""
    words = F.split("before", " ")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))


def count_contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each of the ``wanted`` word sequences (column ``before``) occurs in all texts: ``before``, ``total``.

    With each sequence its shorter endings are wanted too, so only words that
    are wanted by themselves can end one.
    """
    words = docs.select(_context_words(F.col("text")).alias("words"))
    # Each word is w0, and w1 and so on are those before it.
    shifted = [F.concat(F.array_repeat(F.lit(None).cast("string"), i), "words").alias(f"w{i}") for i in range(CONTEXT_WORDS)]
    runs = words.select(F.inline(F.arrays_zip(*shifted))).join(wanted, F.col("w0") == F.col("before"), "left_semi")
    # A run that would begin before its text is null and meets no pattern.
    whole = [F.when(F.col(f"w{n}").isNotNull(), F.concat_ws(" ", *[f"w{i}" for i in range(n, -1, -1)])) for n in range(CONTEXT_WORDS)]
    return runs.select(F.explode(F.array(*whole)).alias("before")).join(wanted, "before").groupBy("before").agg(F.count(F.lit(1)).alias("total"))


def trusted_patterns(spans: DataFrame, docs: DataFrame, support: int, trust: float, rounds: int, broadcast_rows: int) -> DataFrame:
    """Patterns before identifiers, as ``before`` and ``found_kind``, scored over ``rounds`` rounds.

    A pattern needs ``support`` different known identifiers after it, and
    known identifiers of one kind after at least a share ``trust`` of its
    occurrences.  Identifiers found by trusted patterns count as known in the
    next round.
    """
    graph = spans.where("before <> ''").select(F.explode(_patterns()).alias("before"), "match", "kind").groupBy("before", "match", "kind").agg(F.count(F.lit(1)).alias("n"))
    common = graph.where(F.col("kind") != OTHER).groupBy("before").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= support)
    common = store(common.select("before"), "patterns")
    totals = store(count_contexts(docs, broadcast_if_small(common, broadcast_rows)), "pattern-totals")
    edges = store(graph.join(totals, "before"), "pattern-graph")
    known = edges.where(F.col("kind") != OTHER).select("match", F.col("kind").alias("found_kind")).distinct()
    for _ in range(rounds):
        scored = edges.join(known, "match").groupBy("before", "total", "found_kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("seeds"))
        good = scored.where((F.col("seeds") >= support) & (F.col("n") >= trust * F.col("total")))
        patterns = store(good.groupBy("before").agg(F.max_by("found_kind", F.struct("n", "found_kind")).alias("found_kind")), "trusted-patterns")
        more = edges.where(F.col("kind") == OTHER).join(patterns, "before").select("match", "found_kind")
        known = store(known.union(more).distinct(), "known-identifiers")
    return patterns


def find_personal_data(docs: DataFrame, support: int = 5, trust: float = 0.5, rounds: int = 3, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Spans of personal data: ``doc``, ``kind``, ``start``, ``end`` (exclusive, in code points), ``match``, ``learned``.

    ``docs`` has ``doc`` (any key without nulls) and ``text``; null has none.
    """
    spans = store(find_spans(docs), "spans")
    patterns = trusted_patterns(spans, docs, support, trust, rounds, broadcast_rows)
    fixed = spans.where(F.col("kind") != OTHER).select("doc", "kind", "start", "end", "match", F.lit(False).alias("learned"))
    # The longest trusted pattern before an identifier tells its kind.
    others = spans.where((F.col("kind") == OTHER) & (F.col("before") != "")).select("doc", "start", "end", "match", F.explode(_patterns()).alias("before"))
    learned = others.join(patterns, "before").groupBy("doc", "start", "end", "match").agg(F.max_by("found_kind", F.length("before")).alias("kind"))
    return fixed.union(learned.select("doc", "kind", "start", "end", "match", F.lit(True)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document; ``n_`` columns count fixed forms."""
    docs = table(spark, folder, "documents")
    key = content_key(F.col("doc_id"), F.col("text")).alias("doc")
    found = find_personal_data(docs.select(key, "text"))
    order = F.array_position(F.array(*map(F.lit, FIXED_KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("name"))
    fixed, personal = ~F.col("learned"), F.col("kind").isin(*KINDS)
    listed = found.groupBy("doc").agg(
        *[F.count_if(fixed & (F.col("kind") == k)).alias(f"n_{k}") for k in FIXED_KINDS],
        F.sort_array(F.collect_list(F.when(fixed & personal, span))).alias("base"),
        F.sort_array(F.collect_list(span)).alias("all"),
    )
    listed = store(listed.select("doc", *[f"n_{k}" for k in FIXED_KINDS], F.array_join("base.name", ",").alias("base"), F.array_join("all.name", ",").alias("spans")), "listed-spans")
    return docs.select("doc_id", key).join(listed, "doc", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce(f"n_{SECRET}", F.lit(0)).cast("long").alias(f"n_{SECRET}"),
    )
