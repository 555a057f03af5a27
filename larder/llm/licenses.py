"""Identify licences by the digest of their canonical text, using only DataFrame functions.

Documents and known licences are normalised with the same expressions, which remove the differences
that the SPDX matching guidelines ignore. A hash join on the digests then finds the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import corpus, license_catalog
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.storage import materialize
from larder.operators.joins import Lookup
from larder.sources.tables import create_small_df

# Granularities at which a document is matched, from widest to narrowest.
SCOPES = ["text", "paragraph", "line"]

# Determines the primary licence when several match. A bare "all rights reserved" ranks last.
TERMS_PRECEDENCE = [
    license_catalog.RESTRICTED,
    license_catalog.COPYLEFT,
    license_catalog.PERMISSIVE,
    license_catalog.RESERVED,
]

# Equivalent spellings, matched after spaces and punctuation are removed.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "https": "http",
}

# The normalised text before and after a copyright holder's name in a licence.
HOLDER_NAME_DELIMITERS = [
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asisandany"),
    ("innoeventshall", "beliableforany"),
    ("providedasisand", "disclaimsallwarranties"),
]

# Equivalent licence notice prefixes, in normalised form. All are replaced with "license".
NOTICE_PREFIX_PATTERN = (
    r"^(?:spdxlicenseidentifier|(?:(?:this[a-z]{4,8}|text|content)is)?"
    r"(?:licensed|released|distributed|available|published)under(?:thetermsof)?"
    r"(?:the|a(?!pache|gpl|rtistic))?)"
)

# Phrases that mark the start of the licence text after a copyright statement.
OPENING_PHRASES = [
    "all rights reserved",
    "everyone is permitted",
    "permission (?:is|to)",
    "redistribution and use",
    "this (?:is free|source code|[a-z]{4,8} is)",
    "(?:licen[sc]ed|released|distributed|available|published) under",
    "licen[sc]e:",
    "spdx",
    "comes with",
]

# Words that introduce conditions, and so must never match as part of a holder's name.
CONDITION_WORDS_PATTERN = (
    "no|non|not|never|only|except|without|must|may|shall|licen[sc]e"
)

# In a text with these phrases, "all rights reserved" is just the header of a licence, known or not.
GRANT_PATTERN = "redistributionanduse|herebygrant"

# Every repetition that can fail is bounded, so that matching takes linear time on any input.
_WORD_SEPARATOR = r"[^\p{L}\p{N}]{1,200}+"
_WORD_SEPARATOR_IN_PARAGRAPH = r"[^\p{L}\p{N}\n]{0,80}+\n?+[^\p{L}\p{N}\n]{0,80}+"
_COPYRIGHT = r"(?:copyright[\s:*#/]{0,20}+(?:\(c\)|©|\d{4}|[\[<{])|\(c\) ?\d{4}|©)"
_COPYRIGHT_HOLDER = rf"(?:{_WORD_SEPARATOR_IN_PARAGRAPH}(?!(?:{CONDITION_WORDS_PATTERN})\b)[\p{{L}}\p{{N}}]{{1,40}}+){{0,40}}?"
_OPENING_PATTERN = "|".join(OPENING_PHRASES).replace(" ", _WORD_SEPARATOR)
_COPYRIGHT_STATEMENT = (
    rf"{_COPYRIGHT}{_COPYRIGHT_HOLDER}{_WORD_SEPARATOR}(?={_OPENING_PATTERN})"
)
_COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n©(]{{0,20}}+{_COPYRIGHT}.*"
_LIST_MARKER = r"([.:;]\s[^\p{L}\p{N}]{0,200}+)(?:\d{1,2}|[a-z])[.)](?=\s)"
_ZERO_MINOR = r"\.0(?<=\d\.0)(?!\d)"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}\n]+"
_VERSION_WORD = r"v(?:ersion)?(?=\d)"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
_END_OF_TERMS = "endoftermsandconditions"
_LICENSE_SCHEMA = "license string, terms string"


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``license``, ``terms``, ``scope`` and ``licenses`` for each input row.

    The full text is matched against ``known`` (``license``, ``terms``, ``text``), or against
    ``builtin_digests`` by default. If it does not match, whole paragraphs and lines are matched to
    find embedded notices. Matching ignores case, line wrapping, punctuation, list markers,
    copyright statements, holder names, and the variants in ``SPELLING_REPLACEMENTS`` and
    ``NOTICE_PREFIX_PATTERN``. Any other difference prevents a match, so a modified licence is not
    reported as the original.

    ``licenses`` lists all matches, sorted by id. ``license`` is the best match, ranked by
    ``TERMS_PRECEDENCE``, then widest scope, then id. If nothing matches, as for null and empty
    texts, the list is empty and the other three columns are null. Texts of any length are scanned
    in full, in linear time. Duplicate rows each get a result, and other columns are ignored.
    """
    known_digests = (
        builtin_digests(docs.sparkSession) if known is None else license_digests(known)
    )
    packed_docs = corpus.pack_documents(docs)
    segments = packed_docs.select(
        *KEY_COLUMNS, _normalize_lines(corpus.text_or_empty()).alias("lines")
    )
    segments = segments.withColumn(
        "lines", _strip_redundant_rights_reserved(F.col("lines"))
    )
    segments = segments.select(
        *KEY_COLUMNS,
        F.posexplode(_split_by_scope(F.col("lines"))).alias("scope", "units"),
    )
    digests = segments.select(
        *KEY_COLUMNS, "scope", F.explode("units").alias("unit")
    ).select(*KEY_COLUMNS, "scope", _compute_digest(F.col("unit")).alias("digest"))
    matches = Lookup(known_digests, ["digest"]).attach_to(digests)
    is_partial_match = F.col("scope") > 0
    terms_rank = F.array_position(F.lit(TERMS_PRECEDENCE), F.col("terms"))
    doc_licenses = matches.groupBy(*KEY_COLUMNS).agg(
        F.min(
            F.struct(is_partial_match, terms_rank, "scope", "license", "terms")
        ).alias("best"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    # Ignore notices inside a full licence text, since they are only examples.
    license_ids = F.when(F.col("best.scope") > 0, F.col("licenses")).otherwise(
        F.array("best.license")
    )
    doc_licenses = doc_licenses.withColumn("licenses", license_ids)
    return (
        packed_docs.select(*KEY_COLUMNS)
        .join(materialize(doc_licenses, "licenses"), KEY_COLUMNS, "left")
        .select(
            corpus.restore_doc_id("doc").alias("doc_id"),
            "best.license",
            "best.terms",
            F.get(F.lit(SCOPES), F.col("best.scope")).alias("scope"),
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        )
    )


def license_digests(known: DataFrame) -> DataFrame:
    """Return one ``license`` and its ``terms`` for each ``digest`` of the ``known`` texts.

    Texts are hashed with and without any appendix. Texts that normalise to empty are skipped.
    """
    full_text = F.replace(_normalize_lines(corpus.text_or_empty()), F.lit("\n"))
    without_appendix = F.substring_index("whole", _END_OF_TERMS, 1)
    return _deduplicate_by_digest(
        known.select("license", "terms", full_text.alias("whole"))
        .withColumn("unit", F.explode(F.array("whole", without_appendix)))
        .filter(F.col("unit") != "")
        .withColumn("digest", _compute_digest(F.col("unit")))
    )


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of the full texts and notices of common licences."""
    texts = create_small_df(
        spark, license_catalog.known_texts(), f"{_LICENSE_SCHEMA}, text string"
    )
    precomputed = create_small_df(
        spark, license_catalog.known_digests(), f"{_LICENSE_SCHEMA}, digest string"
    )
    return _deduplicate_by_digest(precomputed.unionByName(license_digests(texts)))


def _deduplicate_by_digest(digests: DataFrame) -> DataFrame:
    first_license = F.min(F.struct("license", "terms")).alias("first")
    return digests.groupBy("digest").agg(first_license).select("digest", "first.*")


def _normalize_lines(text: Column) -> Column:
    """Normalise text to lower-case letters, digits and line feeds.

    A copyright statement is removed up to one of the ``OPENING_PHRASES``, regardless of line
    wrapping. If no such phrase follows, it is removed up to the end of its line.
    """
    text = F.regexp_replace(
        F.replace(F.lower(text), F.lit("&"), F.lit("and")), r"\h{2,}", " "
    )
    text = F.regexp_replace(text, _COPYRIGHT_STATEMENT, "\n\n")
    text = F.regexp_replace(text, f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", "$1")
    return F.regexp_replace(text, f"{_ZERO_MINOR}|{_NOT_ALPHANUMERIC}", "")


def _strip_redundant_rights_reserved(lines: Column) -> Column:
    is_redundant = lines.contains("reserved") & F.replace(lines, F.lit("\n")).rlike(
        GRANT_PATTERN
    )
    return F.when(
        is_redundant, F.regexp_replace(lines, "all\n?rights\n?reserved", "")
    ).otherwise(lines)


def _split_by_scope(lines: Column) -> Column:
    """Split text for each of ``SCOPES``. A single paragraph is skipped, as it is the full text."""
    paragraphs = F.split(lines, r"\n{2,}")
    paragraphs_or_null = F.when(F.size(paragraphs) > 1, paragraphs)
    return F.array(F.array(lines), paragraphs_or_null, F.split(lines, "\n"))


def _compute_digest(segment: Column) -> Column:
    """Hash the canonical text, ignoring "all rights reserved" unless it is the entire segment."""
    joined = F.replace(segment, F.lit("\n"))
    canonical = F.replace(
        F.replace(joined, F.lit(_ALL_RIGHTS_RESERVED)), F.lit(_END_OF_TERMS)
    )
    for spelling, replacement in SPELLING_REPLACEMENTS.items():
        canonical = F.replace(canonical, F.lit(spelling), F.lit(replacement))
    for before, after in HOLDER_NAME_DELIMITERS:
        canonical = F.regexp_replace(
            canonical, f"{before}.{{1,120}}?{after}", before + after
        )
    canonical = F.regexp_replace(
        F.regexp_replace(canonical, _VERSION_WORD, ""), NOTICE_PREFIX_PATTERN, "license"
    )
    return F.sha2(
        F.when(joined == _ALL_RIGHTS_RESERVED, joined).otherwise(canonical), 256
    )
