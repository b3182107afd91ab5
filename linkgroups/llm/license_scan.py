"""Find licences by looking up digests of canonical texts.

Two copies of a licence rarely agree to the byte. Both sides are therefore
reduced to a canonical form (case, punctuation, copyright lines and equivalent
spellings are levelled out) and only its SHA-256 digest is compared, so the
lookup is a hash join however long the texts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.license_texts import known_texts

# Spellings that licence texts use for the same word.
SAME_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorised": "authorized",
    "authorisation": "authorization",
    "cancelled": "canceled",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "licence": "license",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "percent": "per cent",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical form, one `` word word `` line for each of its lines.

    Copyright lines, which name a year, become empty. A null stays null.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    plain = F.regexp_replace(plain, r"(?m)^ ?(copyright|c|©) ([^\n]* )?(19|20)[0-9]{2}\b[^\n]*$", "")
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    same = SAME_WORDS.items()
    return reduce(lambda c, pair: F.replace(c, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), same, plain)


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \n]+", " "))


def _whole(text: Column) -> Column:
    """All lines as one, without a line that reserves all rights unless there is nothing else.

    Such a line belongs to the copyright line above many licences. Alone it is a notice.
    """
    rest = _one_line(F.regexp_replace(text, r"(?m)^ *all rights reserved *$", ""))
    return F.coalesce(F.nullif(rest, F.lit("")), _one_line(text))


def known_digests(spark: SparkSession) -> DataFrame:
    """``(digest, license)`` of the known licence texts and notices."""
    pairs = [F.struct(F.lit(spdx).alias("license"), F.lit(text).alias("text")) for spdx, text in known_texts()]
    known = spark.range(1).select(F.inline(F.array(*pairs)))
    digest = F.sha2(_whole(canonical_lines(F.col("text"))), 256)
    return known.groupBy(digest.alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are, or carry, a known licence text.

    Returns ``(id, text_license, line_licenses)`` for each row with a finding:
    the licence that the whole text equals (else null), and the licences that
    single lines equal, sorted. Null and empty texts match nothing; rows that
    share an id, or have none, are reported one by one; other columns are ignored.
    """
    row = F.monotonically_increasing_id().alias("row")
    lines = docs.select(row, F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("text"))
    line = F.transform(F.split("text", "\n"), lambda x: F.struct(F.lit(False).alias("whole"), _one_line(x).alias("text")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), _whole(F.col("text")).alias("text")))
    units = lines.select("row", "id", F.inline(F.concat(whole, line))).where("text != ''")
    found = units.select("row", "id", "whole", F.sha2("text", 256).alias("digest")).join(known, "digest")
    by_row = found.groupBy("row", F.col("id").alias(id_col)).agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses"),
    )
    return by_row.drop("row")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in ``documents``."""
    return find_licenses(table(spark, tables_dir, "documents"), known_digests(spark))
