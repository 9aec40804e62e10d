"""Text analysis as Spark column expressions.

Everything here builds JVM-side expressions (no Python UDFs), so tokenising,
counting and highlighting stay inside Spark's generated code paths or, for
higher-order functions, at least inside the executor JVM.

Analysis rules: text is lower-cased; every Han character is a token of its
own, and every maximal run of other letters, decimal digits and combining
marks is one token. There is no stemming and no stop list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one token: a single Han character, or a run of other letters, digits and marks.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}\p{M}&&[^\p{IsHan}]]+"
# Tokens plus any single other character: splitting with it and re-joining restores the text.
SEGMENT_PATTERN = TOKEN_PATTERN + r"|[\s\S]"

# Red-font highlight tags of the search API.
PRE_TAG = "<font color='red'>"
POST_TAG = "</font>"

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of analysed tokens of a text column, in text order; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def token_count(tk: Column) -> Column:
    """Number of tokens (the field length ``dl``); 0 for a null token array."""
    return F.when(tk.isNull(), F.lit(0)).otherwise(F.size(tk))


def term_frequency(tk: Column, term: Column | str) -> Column:
    """Occurrences of ``term`` in a token array, without a lambda (stays in codegen)."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.size(tk) - F.size(F.array_remove(tk, t))


def normalize_query_text(q: Column | str) -> Column:
    """Lower-case, trim and collapse inner white space to one space."""
    lowered = F.lower(_col(q))
    trimmed = F.regexp_replace(lowered, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")


def clean_labels(labels: Column | str) -> Column:
    """A list of labels in lower case and without spaces around them: each once, in order, no null or empty ones."""
    cleaned = F.transform(_col(labels), lambda label: F.lower(F.trim(label)))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda label: label != "")))


def idf(df: Column, n: Column) -> Column:
    """Non-negative inverse document frequency ``ln(1 + (N - df + 0.5) / (df + 0.5))``."""
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25(tf: Column, dl: Column, df: Column, n: Column, avgdl: Column) -> Column:
    """BM25 weight of one term in one field."""
    return bm25_from_idf(idf(df, n), tf, dl, avgdl)


def bm25_from_idf(term_idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """BM25 weight given the term's idf."""
    norm = F.lit(BM25_K1) * (F.lit(1.0 - BM25_B) + F.lit(BM25_B) * dl / avgdl)
    return term_idf * tf * F.lit(BM25_K1 + 1.0) / (tf + norm)


def adjacent_swaps(value: Column) -> Column:
    """Every spelling of ``value`` with two neighbouring characters swapped."""
    return F.when(
        F.length(value) >= 2,
        F.transform(
            F.sequence(F.lit(1), F.length(value) - 1),
            lambda i: F.concat(
                value.substr(F.lit(1), i - 1),
                value.substr(i + 1, F.lit(1)),
                value.substr(i, F.lit(1)),
                value.substr(i + 2, F.length(value)),
            ),
        ),
    ).otherwise(F.array().cast("array<string>"))


def edits_within_one(term: Column, value: Column) -> Column:
    """Edit count between ``term`` and ``value`` if at most one, else null.

    An edit inserts, deletes or substitutes one character, or swaps two
    adjacent ones. Spark's ``levenshtein`` counts characters but treats a swap
    as two edits, so swaps are tested separately.
    """
    lev = F.levenshtein(term, value, 1)
    return (
        F.when(term == value, F.lit(0))
        .when(lev == 1, F.lit(1))
        .when(F.array_contains(adjacent_swaps(value), term), F.lit(1))
    )


def similarity(edits: Column, term: Column, value: Column) -> Column:
    """Fuzzy similarity ``max(0, 1 - edits / min(len(value), len(term)))``."""
    shorter = F.least(F.length(term), F.length(value)).cast("double")
    return F.greatest(F.lit(0.0), F.lit(1.0) - edits.cast("double") / shorter)


def deletion_keys(value: Column) -> Column:
    """The value itself plus every spelling with one character deleted.

    Two strings within one edit (including an adjacent swap) always share a
    key, so an equi-join on these keys finds every candidate pair without
    comparing all pairs; candidates are then verified exactly.
    """
    dels = F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda i: F.concat(value.substr(F.lit(1), i - 1), value.substr(i + 1, F.length(value))),
    )
    return F.when(F.length(value) >= 1, F.array_distinct(F.concat(F.array(value), dels))).otherwise(
        F.array(value)
    )


def highlight(text: Column, terms: Column, pre: str = PRE_TAG, post: str = POST_TAG) -> Column:
    """Wrap every token of ``text`` whose lower-cased form is in ``terms``.

    The text is split into tokens and single other characters; only whole
    tokens are compared, so a term never marks part of a longer token, and
    adjacent Han characters are wrapped one by one. Case, spacing and
    punctuation are kept; nothing is escaped.
    """
    segments = F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), 0)
    marked = F.transform(
        segments,
        lambda s: F.when(F.array_contains(terms, F.lower(s)), F.concat(F.lit(pre), s, F.lit(post))).otherwise(s),
    )
    return F.array_join(marked, "")
