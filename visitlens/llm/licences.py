"""Finds licence texts and licence notices by a lookup of canonical digests.

Texts are brought to one form: small letters, single spaces, no punctuation,
no copyright statements, one spelling of equivalent words.  The digest of the form
is joined with the digests of known licences, so a text is found however it is
wrapped, quoted or attributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .licence_texts import DIGESTS, NAMES, NOTICES, TEXTS

#: Spellings that count as equal, in canonical form.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "authorised": "authorized",
    "recognised": "recognized",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "https ": "http ",
}


#: Lines that state a copyright: with a sign, a year, a place for them or a holder's name.  Licences themselves have
#: lines that begin with "copyright notice" or with "(c)" as an item of a list.
_STATEMENT = (
    r"(?m)^[^\p{L}\n]*(?:©|\([cC]\)\s*\d{4}|(?i:copyright)[ \t:]*(?:\([cC]\)|©|\d{4}|[<\[{])"
    r"|Copyright[ \t:]+(?!(?:Holder|Owner|Notice|Licen[cs]e|Law|Act)s?\b)\p{Lu}|(?i:all rights reserved)[^\p{L}\n]*$)[^\n]*$"
)
#: A first line that only names one of the short licences, in canonical form.
_TITLE = r"^(?=.*\b(?:mit|expat|isc|0?bsd)\b)(?=.*\blicense\b).{1,60}$"


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form; copyright statements become empty."""
    text = F.lower(F.regexp_replace(text, _STATEMENT, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, canonical in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def canonical(lines: Column) -> Column:
    """Canonical lines as one text, without a title."""
    lines = F.filter(lines, lambda line: line != "")
    titled = (F.size(lines) > 1) & F.get(lines, F.lit(0)).rlike(_TITLE)
    return F.array_join(F.when(titled, F.slice(lines, 2, F.size(lines))).otherwise(lines), " ")


def known_licences(spark: SparkSession) -> DataFrame:
    """Digests of the known licence texts and of the usual notices that name a licence."""
    texts = [(name, text, True) for name, text in TEXTS.items()]
    texts += [(key, notice.format(name), False) for key, names in NAMES.items() for name in names for notice in NOTICES]
    licence, text, full = (F.lit(list(column)) for column in zip(*texts))
    table = spark.range(1).select(F.inline(F.arrays_zip(licence.alias("licence"), text.alias("text"), full.alias("full"))))
    known = table.select(F.md5(canonical(canonical_lines(F.col("text")))).alias("digest"), "licence", "full")
    digest, licence = (F.lit(list(column)) for column in zip(*DIGESTS.items()))
    long = spark.range(1).select(F.inline(F.arrays_zip(digest.alias("digest"), licence.alias("licence"))))
    return known.union(long.select("digest", "licence", F.lit(True))).dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``licence``, ``notices``.

    ``licence`` is the known licence that the whole text is (else null), and
    ``notices`` the sorted licences that are named by or given in full as a
    line of it.  ``docs`` has ``doc_id`` and ``text``; null and empty texts
    have neither.  Rows with the same id get the findings of all of them.
    ``known`` has ``digest``, ``licence`` and ``full``.
    """
    known = known if known is not None else known_licences(docs.sparkSession)
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole, part = F.struct(F.lit(True).alias("whole"), canonical(F.col("lines")).alias("form")), F.array_distinct("lines")
    parts = F.transform(part, lambda line: F.struct(F.lit(False).alias("whole"), line.alias("form")))
    candidates = lines.select("doc_id", F.explode(F.concat(F.array(whole), parts)).alias("c")).where("c.form != ''")
    # The known licences are a fixed list of a few hundred rows.
    found = candidates.select("doc_id", "c.whole", F.md5("c.form").alias("digest")).join(F.broadcast(known), "digest")
    per_doc = found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
