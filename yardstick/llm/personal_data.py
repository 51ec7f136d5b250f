"""Personal data in texts, with Spark's own functions only.

Regular expressions propose spans, checksums confirm card and account
numbers, and words nearby raise or lower each span's score.  Positions come
from matching each span together with the text since the one before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Proposals by kind.  Look-arounds keep a match from starting inside a run
#: that it would have had to take whole, and possessive repeats keep long runs
#: from being tried again and again.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
}
#: Text without these strings has no span of the kind.
NEEDED = {"email": "@", "phone": "+", "ssn": "-"}
#: Score of a span by itself; a span counts from ACCEPTED on.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
ACCEPTED = 0.5
#: Words whose presence near a span makes it likelier, and words that speak against it.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write|mailto|reach)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|login|logged)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|cvv|expir\w*)\b",
    "phone": r"(?i)\b(?:phone|call|tel|mobile|cell|fax|whatsapp|number)\b",
    "iban": r"(?i)\b(?:iban|account|bank|transfer|bic|swift)\b",
    "ssn": r"(?i)\b(?:ssn|social security|tax id|taxpayer)\b",
}
AGAINST = r"(?i)\b(?:version|release|isbn|order|invoice|example|sample|part no|serial)\b"
NEARBY = 60
#: Spans whose positions are added up together.
BLOCK = 64
#: Kinds that are always reported once their own checks pass, whatever the context.
ALWAYS = ("email", "ip", "card", "phone")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits in ``text`` pass the Luhn check."""
    digits = F.split(F.reverse(_digits(text)), "")
    values = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _mod97(text: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, letters counting from A = 10."""
    compact = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(compact.substr(F.lit(5), F.length(compact)), compact.substr(1, 4))
    signs = F.filter(F.split(moved, ""), lambda s: s != "")
    rest = F.aggregate(
        signs,
        F.lit(0),
        lambda r, s: F.when(s <= "9", r * 10 + F.ascii(s) - 48).otherwise(r * 100 + F.ascii(s) - 55) % 97,
    )
    return rest == 1


def _part_fits(part: Column) -> Column:
    value = F.ltrim(part, F.lit("0"))
    return (F.length(value) < 3) | ((F.length(value) == 3) & (value <= "255"))


CHECKS = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: F.forall(F.split(match, r"\."), _part_fits),
    "card": _luhn,
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
    "iban": _mod97,
    "ssn": lambda match: F.lit(True),
}


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often the result uses it."""
    return F.transform(F.array(value), result)[0]


def _blocks(items: Column) -> Column:
    """A filled array cut into arrays of ``BLOCK`` items, so that a running state never copies more than one of them."""
    places = F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK))
    return F.transform(places, lambda at: F.slice(items, at + 1, BLOCK))


def _spans(text: Column, kind: str) -> Column:
    """Checked spans of one kind: an array of ``start``, ``rank``, ``end``, ``kind``, ``score``.

    Where a span starts follows from the lengths before it.  They are added up
    by blocks of spans first and then within each block, and a block looks for
    context in its own part of the text, so the work grows with the text.
    """
    stepping = F.lit(rf"(?s)\G(.*?)({PATTERNS[kind]})")
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, stepping, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, stepping, F.lit(2)).alias("match"),
    )

    def length(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.length(pair["match"])

    def next_block(starts: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda total, pair: total + length(pair))
        return F.concat(starts, F.array(F.element_at(starts, -1) + size))

    def parts(blocks: Column, starts: Column) -> Column:
        """The blocks with where they start and their part of the text, ``NEARBY`` characters more on either side."""

        def part(block: Column, at: Column) -> Column:
            left = F.greatest(starts[at] - NEARBY, F.lit(0))
            own = text.substr(left + 1, starts[at + 1] - left + NEARBY)
            return F.struct(block.alias("pairs"), starts[at].alias("start"), left.alias("left"), own.alias("text"))

        return F.transform(blocks, part)

    def located(blocks: Column) -> Column:
        return _with(F.aggregate(blocks, F.array(F.lit(0)), next_block), lambda starts: parts(blocks, starts))

    def found(pairs: Column) -> Column:
        spans = F.flatten(F.transform(_with(_blocks(pairs), located), lambda part: _block_spans(part, kind)))
        return F.when(F.size(pairs) > 0, spans).otherwise(F.array().cast(_SPANS))

    return _with(pairs, found)


def _block_spans(part: Column, kind: str) -> Column:
    """Checked and scored spans of one block: its ``pairs``, where they ``start``, and their ``text`` from ``left`` on."""
    empty = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def placed(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(part["start"].alias("at"), empty.alias("spans"))
    found = F.aggregate(part["pairs"], start, placed, lambda s: s["spans"])
    checked = F.filter(found, lambda s: CHECKS[kind](s["match"]))
    text = part["text"]

    def scored(span: Column) -> Column:
        left = F.greatest(span["start"] - NEARBY, F.lit(0))
        around = F.concat(
            text.substr(left - part["left"] + 1, span["start"] - left),
            F.lit(" "),
            text.substr(span["end"] - part["left"] + 1, F.lit(NEARBY)),
        )
        score = (
            F.lit(BASE_SCORE[kind])
            + F.when(around.rlike(CONTEXT[kind]), 0.3).otherwise(0.0)
            - F.when(around.rlike(AGAINST), 0.2).otherwise(0.0)
        )
        return F.struct(
            span["start"].alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("rank"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2).alias("score"),
        )

    reported = F.transform(checked, scored)
    if kind not in ALWAYS:
        reported = F.filter(reported, lambda s: s["score"] >= ACCEPTED)
    return reported.cast(_SPANS)


#: Sorted by its fields in turn, so the order of kinds comes before the end.
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"


def find_personal_data(documents: DataFrame, text_column: str = "text", output: str = "personal_data") -> DataFrame:
    """``documents`` with an array column ``output`` of all spans in each whole text.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``
    (email, ip, card, phone, iban or ssn), ``rank`` (the kind's place in that
    list) and ``score``; spans are ordered by start, then kind.  Spans of
    different kinds may overlap.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast(_SPANS)

    def found(kind: str) -> Column:
        possible = text.contains(NEEDED[kind]) if kind in NEEDED else text.rlike("[0-9]{2}|[0-9][ .-][0-9]")
        return F.when(possible, _spans(text, kind)).otherwise(none)

    return documents.withColumn(output, F.array_sort(F.concat(*map(found, PATTERNS))))


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with every span replaced by its kind in angle brackets, such as ``<email>``.

    Of overlapping spans the first names the replacement, which covers them all.
    """
    marked = find_personal_data(documents, text_column, "_spans")
    text = F.col(text_column)

    def masked(state: Column, block: Column) -> Column:
        """Add the text up to the end of a block of spans, masked, to ``done``; the text after ``at`` is still to come."""
        left = state["at"]
        return _with(text.substr(left + 1, F.greatest(F.array_max(block["end"]) - left, F.lit(0))), lambda part: rest(state, block, part))

    def rest(state: Column, block: Column, part: Column) -> Column:
        left = state["at"]

        def replaced(own: Column, span: Column) -> Column:
            between = part.substr(own["at"] - left + 1, span["start"] - own["at"])
            mask = F.array(between, F.concat(F.lit("<"), span["kind"], F.lit(">")))
            return F.struct(
                F.greatest(own["at"], span["end"]).alias("at"),
                F.when(span["start"] >= own["at"], F.concat(own["done"], mask)).otherwise(own["done"]).alias("done"),
            )

        def added(own: Column) -> Column:
            return F.struct(own["at"].alias("at"), F.concat(state["done"], F.array(F.array_join(own["done"], ""))).alias("done"))

        return F.aggregate(block, F.struct(left.alias("at"), nothing.alias("done")), replaced, added)

    nothing = F.array().cast("array<string>")
    whole = F.aggregate(
        _blocks(F.col("_spans")),
        F.struct(F.lit(0).alias("at"), nothing.alias("done")),
        masked,
        lambda s: F.concat(F.array_join(s["done"], ""), text.substr(s["at"] + 1, F.length(text))),
    )
    return marked.withColumn(text_column, F.when(F.size("_spans") > 0, whole).otherwise(text)).drop("_spans")
