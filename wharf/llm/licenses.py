"""Licence scan by digest: known licence texts anywhere in a document, and lines or paragraphs that are a known notice."""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXTS = os.path.join(os.path.dirname(__file__), "license_texts")

# Equivalent spellings of single words, so that line breaks between words don't matter.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "authorisation": "authorization", "recognised": "recognized",
    "favour": "favor", "judgement": "judgment", "merchantibility": "merchantability", "https:": "http:",
    "version": "v", "&": "and",
}

# A line that states who holds the copyright, unlike one of a licence's body that begins with the word.
COPYRIGHT = (r"(?m)^[^\p{L}\p{N}\n]*(?:©|\([cC]\)[ \t]*(?:\d{4}|(?i:copyright))"
             r"|(?i:copyright)[ \t:,]*(?:\([cC]\)|©|\d{4}|[\[<{])"
             r"|(?:Copyright|COPYRIGHT)[ \t:]+(?i:by[ \t]+)?(?!(?i:holders?|owners?|notices?|licen[sc]es?|laws?|acts?|and|or"
             r"|interests?|in|is|as|for|to|of|rights?|treaty|statements?|disclaimers?)\b)\p{Lu})[^\n]*")

BREAK = "\f"  # stands on the blank line between two paragraphs
CUT = "y"  # cuts texts into parts, the same wherever a passage stands
KNOWN_AT_ONCE = 200_000  # known texts whose digests are broadcast together, some 30 MB


def canonical_lines(text: Column) -> Column:
    """Letters and digits only, in lower case and one spelling, without copyright statements.

    Line breaks stay, and blank lines between paragraphs hold ``BREAK``.
    """
    # The slow pattern runs only where it can match; the dash keeps its line from being a blank one.
    stated = F.lower(text).contains("copyright") | F.lower(text).contains("(c)") | text.contains("©")
    text = F.when(stated, F.regexp_replace(text, COPYRIGHT, "-")).otherwise(text)
    text = F.regexp_replace(F.replace(text, F.lit(BREAK), F.lit(" ")), r"\n[ \t\r]*\n", f"\n{BREAK}\n")
    text = F.lower(text)
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\n{BREAK}]+", "")


def joined(lines: Column) -> Column:
    """Canonical lines as one string, the same however the text was wrapped."""
    return F.replace(F.replace(lines, F.lit("\n"), F.lit("")), F.lit(BREAK), F.lit(""))


def known_licenses(spark: SparkSession, folder: str = TEXTS) -> DataFrame:
    """``license_id, text`` of the licences that come with the library, one file each, named by SPDX id.

    Files named ``<id>_<anything>.txt`` are further texts of the same licence, such as its usual notice.
    """
    rows = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            rows.append((name.removesuffix(".txt").split("_")[0], f.read()))
    return spark.createDataFrame(rows, "license_id string, text string")


def _digests(known: DataFrame) -> DataFrame:
    """What to look known texts (``license_id, known, long``) up by, one row per licence and text.

    ``key`` is the hash of a whole notice.  Of a long text it is the hash of its
    longest part between two ``CUT`` letters, which is part ``nth`` of ``parts``;
    ``head`` characters lie before the first of these letters.  A long text with
    fewer than two of them is looked up like a notice.
    """
    parts = F.split("known", CUT, -1)
    inner = F.transform(parts, lambda part, i: F.struct(F.char_length(part).alias("n"), i.alias("i"), part.alias("part")))
    longest = F.array_max(F.slice(inner, 2, F.greatest(F.size("parts") - 2, F.lit(0))))
    known = known.withColumn("parts", parts).withColumn("longest", F.when(F.col("long"), longest))
    return known.select(
        "license_id", F.col("longest").isNotNull().alias("cut"), F.xxhash64(F.coalesce("longest.part", "known")).alias("key"),
        F.col("longest.i").alias("nth"), F.size("parts").alias("parts_known"), F.char_length(F.col("parts")[0]).alias("head"),
        F.char_length("known").alias("length"), F.sha2("known", 256).alias("digest"))


def _line_of(lines: Column, start: Column) -> Column:
    """Number of the line of ``lines`` that holds the letter or digit number ``start``."""
    def step(state: Column, line: Column) -> Column:
        seen = state["seen"] + F.when(line == BREAK, 0).otherwise(F.char_length(line))
        before = ~state["met"] & (seen <= start)
        return F.struct(seen.alias("seen"), (state["line"] + before.cast("int")).alias("line"), (~before).alias("met"))

    begin = F.struct(F.lit(0).alias("seen"), F.lit(0).alias("line"), F.lit(False).alias("met"))
    return F.aggregate(F.split(lines, "\n", -1), begin, step, lambda state: state["line"])


def _outermost(found: DataFrame) -> DataFrame:
    """Notices, and those passages (``start`` to ``stop``) that don't lie within a longer one of the same text."""
    text = ["doc_id", "text_hash", "cut"]
    earlier = Window.partitionBy(*text).orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    inside = (F.max("stop").over(earlier) >= F.col("stop")) | (F.max("stop").over(Window.partitionBy(*text, "start")) > F.col("stop"))
    return found.withColumn("inside", F.coalesce(inside, F.lit(False))).where("not cut or not inside")


def license_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match: ``doc_id, unit, position, license_id``.

    Known texts of several lines are found anywhere, however they are wrapped,
    indented or commented out: ``unit`` is ``text`` if nothing else is in the
    document, else ``passage``, with the number of the line it begins in as
    ``position``.  Within a longer known text, only the longer one counts.

    Known texts of one line are notices, too short to be searched for inside
    sentences: they match a whole ``text``, ``paragraph`` (between blank lines) or
    ``line``, and ``position`` counts from 0 among the document's units of that
    kind.  A document of one paragraph or line is reported once, as the larger
    unit.

    Everything is found by digest, in one pass over the documents: their units, and
    the parts between ``CUT`` letters, are joined with those of the known texts, and
    a part that is met leads to the digest of the whole passage around it.  NULL and
    empty texts match nothing.  ``known`` is a catalogue of texts; its digests are
    sent to the executors, at most ``KNOWN_AT_ONCE`` at a time.
    """
    known = known.select("license_id", joined(canonical_lines(F.col("text"))).alias("known"),
                         F.btrim("text", F.lit(" \t\r\n")).contains("\n").alias("long")).where("known <> ''").distinct()
    digests = _digests(known)
    # Without NULLs, Spark has no reason to normalise every text a second time in a filter.
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), canonical_lines(text).alias("lines"))
    units = docs.select("doc_id", "lines", joined(F.col("lines")).alias("text"),
                        F.split("lines", f"\n{BREAK}\n", -1).alias("paragraph"), F.split("lines", "\n", -1).alias("line"))
    units = units.withColumn("parts", F.split("text", CUT, -1))

    def numbered(unit: str, values: Column) -> Column:
        return F.transform(values, lambda value, i: F.struct(
            F.lit(unit).alias("unit"), i.alias("position"), F.xxhash64(value).alias("key"), value.alias("value")))

    none = F.array().cast("array<string>")
    entries = F.concat(
        numbered("text", F.array("text")),
        numbered("paragraph", F.when(F.size("paragraph") > 1, F.transform("paragraph", joined)).otherwise(none)),
        numbered("line", F.when(F.size("line") > F.size("paragraph"), F.transform("line", joined)).otherwise(none)),
        numbered("passage", F.col("parts")))
    entries = units.select("doc_id", "lines", "text", "parts", F.explode(entries).alias("e")).select(
        "doc_id", "lines", "text", "parts", "e.*", (F.col("e.unit") == "passage").alias("cut"))

    slices = -(-digests.count() // KNOWN_AT_ONCE)
    met = [entries.join(F.broadcast(digests.where(F.pmod("key", F.lit(slices)) == i)), ["key", "cut"]) for i in range(max(slices, 1))]
    met = functools.reduce(DataFrame.unionByName, met)

    # Where the matched value lies: a notice is its unit, a long text surrounds the part that was met.
    first = F.col("position") - F.col("nth")
    start = F.when(first >= 0, F.char_length(F.array_join(F.slice("parts", 1, F.greatest(first, F.lit(0)) + 1), CUT)) - F.col("head"))
    met = met.withColumn("start", F.when(F.col("cut"), start).otherwise(0))
    value = F.when(F.col("cut"), F.substring("text", F.col("start") + 1, F.col("length"))).otherwise(F.col("value"))
    found = met.where((F.col("start") >= 0) & (F.sha2(value, 256) == F.col("digest")))
    whole = F.col("cut") & (F.col("start") == 0) & (F.col("length") == F.char_length("text"))
    found = found.select(
        "doc_id", F.xxhash64("lines").alias("text_hash"), "cut", "start", (F.col("start") + F.col("length")).alias("stop"), "license_id",
        F.when(whole, "text").otherwise(F.col("unit")).alias("unit"),
        F.when(whole, 0).when(F.col("cut"), _line_of(F.col("lines"), F.col("start"))).otherwise(F.col("position")).alias("position"))
    return _outermost(found).select("doc_id", "unit", "position", "license_id")
