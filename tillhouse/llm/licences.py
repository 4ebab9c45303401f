"""Detect licences by hashing their normalised text, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list numbers and copyright lines are ignored, and equivalent spellings map to a canonical form.
Matching is exact, so a licence with a modified or added clause does not match the original.
Paragraphs and sentences are also matched individually to detect notices embedded in prose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import stored, texts
from tillhouse.llm.licence_texts import known_licences
from tillhouse.session import create_literal_df

# Maps spelling variants in licence texts (with spaces removed) to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_COPYRIGHT = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<])|(?:©|\(c\))\h*+(?:\d{4}|copyright))[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_LINE_OPENING = rf"\n[^\p{{L}}\p{{N}}\n(©]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_SENTENCE_END = r"[.!?]\h++(?=\p{L})"
_SCOPES = ("text", "paragraph", "sentence")
# Broadcast the digest lookup table up to this many rows (a few megabytes).
_MAX_BROADCAST_DIGESTS = 100_000


def scan_licences(
    docs: DataFrame, reference_texts: DataFrame | None = None
) -> DataFrame:
    """Match each document against ``reference_texts``, a table of ``(licence, text)``.

    Returns one row per document: ``doc_id``, ``licences`` (sorted, empty if none match), ``scope``
    (the widest matching segment: ``text``, ``paragraph``, ``sentence`` or null) and ``digest`` (the
    SHA-256 of that segment). If the full text matches a licence, only that licence is reported.
    Null texts and texts without letters or digits never match, regardless of ``reference_texts``.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    docs = texts(docs)
    if reference_texts is None:
        reference_texts = create_literal_df(
            docs.sparkSession, known_licences(), "licence string, text string"
        )
    digests = stored(licence_digests(reference_texts))
    n_digests, max_length = digests.agg(F.count("*"), F.max("length")).first()
    join_strategy = (
        "broadcast" if n_digests <= _MAX_BROADCAST_DIGESTS else "shuffle_hash"
    )

    # Spelling normalisation never halves a text, so longer segments cannot match and need no hash.
    segments = _parts(docs).filter(
        F.octet_length("part").between(1, 2 * (max_length or 0))
    )
    matches = (
        segments.select("doc_id", "scope", _digest(F.col("part")).alias("digest"))
        .join(digests.hint(join_strategy), "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("scope", "digest")).alias("widest"),
            F.collect_set(F.when(F.col("scope") == 0, F.col("licence"))).alias(
                "as_whole"
            ),
            F.collect_set("licence").alias("anywhere"),
        )
    )
    licences = F.when(F.col("widest.scope") == 0, F.col("as_whole")).otherwise(
        F.col("anywhere")
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.sort_array(F.coalesce(licences, F.array())).alias("licences"),
            F.get(F.lit(list(_SCOPES)), F.col("widest.scope")).alias("scope"),
            "widest.digest",
        )
    )


def licence_digests(reference_texts: DataFrame) -> DataFrame:
    """Normalise and hash ``reference_texts`` into distinct ``(licence, digest, length)`` rows."""
    normalised_text = F.replace(_normalise_text(F.col("text")), F.lit("\n"))
    return (
        reference_texts.select("licence", normalised_text.alias("whole"))
        .select("licence", _digest(F.col("whole")), F.octet_length("whole"))
        .toDF("licence", "digest", "length")
        .groupBy("licence", "digest")
        .agg(F.max("length").alias("length"))
        .filter(F.col("licence").isNotNull() & (F.col("length") > 0))
    )


def _normalise_text(text: Column) -> Column:
    """Keep only letters and digits, one sentence per line, with blank lines between paragraphs."""
    text = F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit(" & "), F.lit(" and ")))
    text = F.regexp_replace(text, _LINE_OPENING, "\n")
    text = F.regexp_replace(text, _SENTENCE_END, "\n")
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]++", "")


def _parts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, scope, part)`` for each full text, paragraph and sentence."""
    text = F.col("normalised")
    paragraphs = F.when(text.contains("\n\n"), F.split(text, "\n\n"))
    segments_by_scope = F.array(F.array(text), paragraphs, F.split(text, "\n"))
    return (
        docs.select("doc_id", _normalise_text(F.col("text")).alias("normalised"))
        .select("doc_id", F.posexplode_outer(segments_by_scope).alias("scope", "parts"))
        .select("doc_id", "scope", F.explode("parts").alias("part"))
        .withColumn("part", F.replace("part", F.lit("\n")))
    )


def _digest(segment: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        segment = F.replace(segment, F.lit(variant), F.lit(canonical))
    # Make the digest non-nullable so Spark does not recompute it for the join's null filter.
    return F.coalesce(F.sha2(segment, 256), F.lit(""))
