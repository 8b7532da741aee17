"""Personal data in texts, and terms that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other terms can
reveal the same person: a name that stands beside one address nearly wherever it occurs discloses
it. Co-occurrence counts over the corpus measure how much of a term's use lies in lines with one
protected value; terms above a threshold are marked as well, and can be removed with the rest.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .links import saved

STRETCH_WORDS = 64
GROUP = 64
KINDS = ("email", "ip", "card", "phone")
#: A match starts where the one before ended, or where no earlier character could begin it; long runs
#: of allowed characters are then read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_SPAN = "struct<kind: string, start: int, end: int, value: string>"


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of a pattern as an array of (kind, start, end, value), counted in characters."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def shifted(group: Column) -> Column:
        return F.transform(group["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (group["at"] + s["start"]).alias("start"), (group["at"] + s["end"]).alias("end"),
            s["value"].alias("value")))

    def follow(state: Column, group: Column) -> Column:
        placed = F.struct(state["at"].alias("at"), group["spans"].alias("spans"))
        return F.struct((state["at"] + group["at"]).alias("at"), F.concat(state["groups"], F.array(placed)).alias("groups"))

    # Arrays are copied as they grow, so places are counted within groups first.
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    no_groups = F.struct(F.lit(0).alias("at"), F.array().cast(
        f"array<struct<at: int, spans: array<{_SPAN}>>>").alias("groups"))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        gap.alias("gap"), value.alias("value")))
    starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(GROUP))
    # An expression in a lambda is computed for each element, a variable isn't; so the pairs are made one.
    groups = F.transform(F.array(pairs), lambda pairs: F.transform(
        starts, lambda at: F.aggregate(F.slice(pairs, at, F.lit(GROUP)), none, add)))[0]
    return F.flatten(F.transform(F.aggregate(groups, no_groups, follow)["groups"], shifted))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def protected_values(text: Column) -> Column:
    """All e-mail and IP addresses, card and phone numbers of a text, by kind and then by place."""
    none = F.array().cast(f"array<{_SPAN}>")
    marks = {"email": text.contains("@"), "phone": text.contains("+"),
             "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]")}

    def valid(kind: str) -> Column:
        return F.filter(matches(text, F.lit(PATTERNS[kind]), kind), lambda span: _valid(kind, span["value"]))

    return F.concat(*(F.when(marks[kind], valid(kind)).otherwise(none) for kind in KINDS))


def _stretches(text: Column) -> Column:
    """The lines of a text; longer ones in parts of STRETCH_WORDS words, so that a part has few values and terms."""
    return F.regexp_extract_all(text, F.lit(rf"[^ \n]++(?: ++[^ \n]++){{0,{STRETCH_WORDS - 1}}}+"), F.lit(0))


def _words(stretch: Column) -> Column:
    return F.filter(F.array_distinct(F.split(stretch, " ")), lambda word: F.length(word) > 1)


def disclosing_terms(found: DataFrame, docs: DataFrame, min_share: float, min_lines: int) -> DataFrame:
    """Terms that disclose a protected value: (value, term).

    At least ``min_lines`` different lines have both, and they make up ``min_share`` of all lines of
    the corpus that have the term. Copies of a line count once as evidence. A line of more than STRETCH_WORDS
    words counts as several.
    """
    lines = found.filter(F.size("spans") > 0).select(F.explode(_stretches(F.col("text"))).alias("line")).select(
        "line", F.explode(F.array_distinct(F.transform(
            protected_values(F.col("line")), lambda s: s["value"]))).alias("value"))
    together = lines.select("value", F.xxhash64("line").alias("line_id"), F.explode(_words(F.replace(
        "line", "value", F.lit(" ")))).alias("term")).groupBy("value", "term", "line_id").agg(F.count("*").alias("n"))
    together = saved(together.groupBy("value", "term").agg(F.sum("n").alias("n"), F.count("*").alias("lines")).filter(
        F.col("lines") >= min_lines))
    usage = docs.select(F.explode(_stretches(F.col("text"))).alias("line")).select(
        F.explode(_words(F.col("line"))).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    return together.join(usage, "term").filter(F.col("n") >= F.col("uses") * min_share).select("value", "term")


def personal_data(docs: DataFrame, min_share: float = 0.5, min_lines: int = 3) -> DataFrame:
    """Spans of personal data in each text.

    Returns one row per input row: doc_id and spans, an array of (kind, start, end, value) in
    characters with the end exclusive: first the protected values by kind and place, then terms that
    disclose a protected value of the same text. Null and empty texts have no spans.
    """
    spans = protected_values(F.coalesce("text", F.lit("")))
    found = saved(docs.select("doc_id", "text").withColumn("spans", spans).withColumn(
        "text", F.when(F.size("spans") > 0, F.col("text"))))
    some = found.filter(F.size("spans") > 0).withColumn("text_id", F.xxhash64("text"))
    terms = saved(disclosing_terms(found, docs, min_share, min_lines))
    wanted = some.select("text_id", F.explode(F.transform("spans", lambda s: s["value"])).alias("value")).distinct().join(
        terms, "value").groupBy("text_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    # Terms are quoted; one that has the end mark of a quotation gets it as a quoted backslash and a letter.
    quoted = F.array_join(F.transform("terms", lambda t: F.concat(
        F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?<![^ \n])(?:"), quoted, F.lit(r")(?![^ \n])"))
    marked = some.join(wanted, "text_id", "left").select("doc_id", F.when(
        F.col("terms").isNull(), F.col("spans")).otherwise(
        F.concat("spans", matches(F.col("text"), pattern, "term"))).alias("spans"))
    return marked.unionByName(found.filter(F.size("spans") == 0).select("doc_id", "spans"))


def sanitized(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        piece = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["),
                         span["kind"], F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), piece.alias("done")))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), add, lambda state: F.concat(
        state["done"], F.substring(text, state["at"] + 1, F.length(text))))
