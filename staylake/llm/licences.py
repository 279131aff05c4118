"""Licence scan: recognise texts that are, as a whole, a known licence.

A text is brought to a canonical form and its digest looked up among those of
known licences by a join.  Case, punctuation, line breaks, copyright statements
and equivalent spellings make no difference; any other word does.

Defined results for odd input: null and empty texts, and texts of copyright
statements alone, match nothing.  Known licences with equal canonical forms are
reported under the first of their names.  Repeated rows are matched one by one.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word; all become the last one.
SPELLINGS = (
    ("licence", "license"),
    ("sublicence", "sublicense"),
    ("organisation", "organization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("judgement", "judgment"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
)
# First words of licences that may follow a copyright statement in its paragraph.
OPENINGS = r"(?:everyone is permitted to copy|permission is hereby granted|redistribution and use in source)"
# Words that names and addresses of holders do without.  From the first of them
# on, a line says something of its own.
TERMS = (
    r"\b(?:you|your|we|may|must|shall|will|can|cannot|not|no|is|are|was|be|this|these|that|if|but|only|except|everyone|"
    r"permission|permitted|granted|forbidden|prohibited|allowed|use|uses|used|using|redistribution|provided|subject|"
    r"under|licensed?|licenced?)\b"
)
HOLDER = rf"(?:(?!{TERMS})[^\n])*"
# A statement with its address lines ends before an opening, or else with its
# line.  An unfilled one can stand anywhere.
COPYRIGHT_STATEMENT = (
    r"(?m)copyright\s+\(c\)\s+<year>\s+<name of author>|^[^\p{L}\p{N}\n]*(?:all rights reserved\b|"
    r"(?:copyright\b(?=[^\n]{0,80}(?:\d{4}|\(c\)|©|<|\[))|\(c\)(?=[^\n]{0,80}\d{4})|©)"
    rf"(?:(?:{HOLDER}\n(?=[^\n]*\S)){{0,5}}?{HOLDER}(?={OPENINGS})|{HOLDER}))"
)


def canonical(text: Column) -> Column:
    """The canonical form of ``text``; empty if nothing is left."""
    bare = F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, " ")
    # Two blanks between words, so that neighbours can both be respelt.
    words = F.concat(F.lit(" "), F.regexp_replace(bare, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))

    def respell(c: Column, pair: tuple[str, str]) -> Column:
        old, new = (" " + spelling.replace(" ", "  ") + " " for spelling in pair)
        return F.replace(c, F.lit(old), F.lit(new))

    return F.trim(reduce(respell, SPELLINGS, words))


def bundled_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that come with the library."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return spark.createDataFrame([(f.stem, f.read_text("utf-8")) for f in files], "licence string, text string")


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, the canonical ``digest`` of each text (null if nothing is
    left of it), and the ``licence`` it is, if any."""

    def digest(text: str) -> Column:
        form = canonical(F.col(text))
        return F.when(form != "", F.sha2(form.cast("binary"), 256))

    names = known.select("licence", digest("text").alias("known_digest")).where("known_digest IS NOT NULL")
    names = names.groupBy("known_digest").agg(F.min("licence").alias("licence"))
    texts = documents.select("doc_id", digest("text").alias("digest"))
    return texts.join(names, F.col("digest") == F.col("known_digest"), "left").select("doc_id", "digest", "licence")
