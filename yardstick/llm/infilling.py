"""Fill-in-the-middle training texts, with Spark's own functions only.

A model learns to fill gaps from texts whose middle is moved to the end.  A
text is cut into units (a word with the white space before it, or white space
alone).  ``regexp_count`` gives their number n, two hashes of the document's
id choose the cuts, and one pattern for each row counts the units out:
``(unit{a})(unit{b-a})(rest)`` captures prefix, middle and suffix in a single
match, which the replacement puts in their new order.  Possessive groups keep
that match from ever going back, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms: prefix, suffix, middle; suffix before prefix; or the text as it is.
PSM, SPM, PLAIN = "psm", "spm", "plain"
#: How each form lays out the captured prefix ($1), middle ($2) and suffix ($3) ...
LAYOUTS = {PSM: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", SPM: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
#: ... and how the three are captured again, and put back.
RESTORING = {
    PSM: (rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2"),
    SPM: (rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1"),
}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four independent numbers below 2**32 from a digest of seed and key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange_middles(
    documents: DataFrame,
    key: str = "doc_id",
    text_column: str = "text",
    output: str = "infilling",
    rate: int = 50,
    spm_rate: int = 80,
    seed: int = 42,
) -> DataFrame:
    """``documents`` with a struct column ``output`` that holds the training text.

    Its fields are ``units`` (their number), ``form``, ``text`` (the training
    text), ``prefix_chars`` and ``middle_chars`` (null for plain texts).
    ``rate`` per cent of the documents are rearranged, ``spm_rate`` per cent
    of these with the suffix first.  The choice depends on ``seed`` and the
    id alone, so rows with the same id and text give the same result.  Null
    and empty texts, and those that hold a marker already, stay plain.  A
    column of ``documents`` named ``output`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    first, second, chosen, order = _draws(F.col(key), seed)
    units = F.regexp_count(text, F.lit(UNIT)).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (chosen % 100 >= rate), PLAIN).when(order % 100 < spm_rate, SPM).otherwise(PSM)
    )
    drawn = documents.withColumn(output, F.struct(units.alias("units"), form.alias("form")))
    units, form = F.col(f"{output}.units"), F.col(f"{output}.form")
    cuts = first % (units + 1), second % (units + 1)
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)", F.least(*cuts), F.abs(cuts[0] - cuts[1]))
    layout = F.when(form == SPM, LAYOUTS[SPM]).otherwise(LAYOUTS[PSM])
    moved = F.when(form == PLAIN, text).otherwise(F.regexp_replace(text, pattern, layout))
    drawn = drawn.withColumn(output, F.struct(f"{output}.*", moved.alias("text")))
    moved, rearranged = F.col(f"{output}.text"), form != PLAIN
    # Markers occur once each, so their places give the lengths between them.
    after_prefix = F.when(form == SPM, F.locate(MIDDLE, moved)).otherwise(F.locate(SUFFIX, moved))
    prefix_chars = after_prefix - F.locate(PREFIX, moved) - len(PREFIX)
    middle_chars = F.length(moved) - F.locate(MIDDLE, moved) - len(MIDDLE) + 1
    return drawn.withColumn(
        output,
        F.struct(
            f"{output}.*",
            F.when(rearranged, prefix_chars).cast("long").alias("prefix_chars"),
            F.when(rearranged, middle_chars).cast("long").alias("middle_chars"),
        ),
    )


def restore_middles(text: Column, form: Column) -> Column:
    """The original text, from a training text and its form."""
    restored = text
    for name, (pattern, layout) in RESTORING.items():
        restored = F.when(form == name, F.regexp_replace(text, pattern, layout)).otherwise(restored)
    return restored
