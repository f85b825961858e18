"""Column expressions shared by several operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.vocab import RISK_BANDS

# Characters that make up a word for whole-word matching (ASCII letters, digits, underscore).
WORD_CHARS = "A-Za-z0-9_"


# Whitespace of any kind: ASCII controls, Unicode space separators and next-line.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def risk_band(score: Column) -> Column:
    """Band of a score after clamping it to 0-100; NULL stays NULL (never ``critical``)."""
    clamped = F.greatest(F.lit(0), F.least(F.lit(100), score))
    expr = None
    for name, lower in reversed(RISK_BANDS):
        cond = clamped >= F.lit(lower)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr)


def tokens_present(text: Column, tokens: list[str], phrases: bool = False) -> Column:
    """Distinct vocabulary tokens found in ``text`` with one regular-expression pass.

    Tokens are matched case-insensitively: as whole words (ASCII letters, digits and
    underscore make up a word), or with ``phrases`` as substrings written either as is
    or with underscores as single spaces. Results are the canonical (lower case,
    underscored) tokens in order of appearance; NULL text gives an empty array.
    """
    alternatives = []
    for tok in sorted(tokens, key=len, reverse=True):
        alternatives.append(re.escape(tok))
        if phrases and "_" in tok:
            alternatives.append(re.escape(tok.replace("_", " ")))
    body = "|".join(alternatives)
    pattern = f"(?i)({body})" if phrases else f"(?i)(?<![{WORD_CHARS}])({body})(?![{WORD_CHARS}])"
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)
    return F.array_distinct(F.transform(found, lambda m: F.regexp_replace(F.lower(m), " ", "_")))


def sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


FENCE = r"(?s)```[A-Za-z0-9_+\-]*(.*?)```"


def model_json_text(text: Column) -> Column:
    """The JSON object text in free model output: within the first fenced block if the
    text has a closed code fence, else the whole text; from the first ``{`` through the
    last ``}``. NULL when there is none or it is not a JSON object."""
    has_fence = text.rlike(FENCE)
    return json_object_text(F.when(has_fence, F.regexp_extract(text, FENCE, 1)).otherwise(text))


def json_object_text(text: Column) -> Column:
    """From the first ``{`` of ``text`` through its last ``}``; NULL if that is no JSON object."""
    candidate = F.regexp_extract(text, r"(?s)(\{.*\})", 1)
    parsed = F.try_parse_json(candidate)
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    return F.when((candidate != "") & parsed.isNotNull() & is_object, candidate)


def json_field_text(json_text: Column, field: str) -> Column:
    """A top-level field of a JSON object as text (NULL when absent or not a scalar)."""
    return F.try_variant_get(F.try_parse_json(json_text), f"$.{field}", "string")


def best_jaccard(found: dict[str, Column], candidates: list[tuple[str, list[str]]]) -> tuple[Column, Column]:
    """Best candidate by Jaccard similarity of a row's found tokens and each
    candidate's token set; ties go to the earlier candidate; NULL when no candidate
    shares a token. ``found`` maps every vocabulary token to a boolean column.

    Returns (candidate name, score). The expression grows linearly with the number of
    candidates and needs no join or shuffle.
    """
    n_found = sum((F.when(c, 1).otherwise(0) for c in found.values()), F.lit(0))
    scores = []
    for _, tokens in candidates:
        distinct = sorted(set(tokens))
        inter = sum((F.when(found[t], 1).otherwise(0) for t in distinct if t in found), F.lit(0))
        union = n_found + F.lit(len(distinct)) - inter
        scores.append(F.when(inter > 0, (inter / union).cast("double")))
    arr = F.array(*scores)
    best = F.array_max(arr)
    names = F.array(*[F.lit(name) for name, _ in candidates])
    pos = F.array_position(arr, best)
    return F.when(best.isNotNull(), F.element_at(names, pos.cast("int"))), best


def token_flags(found: Column, tokens: list[str]) -> dict[str, Column]:
    """Per vocabulary token, whether it is in the array ``found``."""
    return {tok: F.array_contains(found, tok) for tok in tokens}


DAY_SECONDS = 86_400


def utc_day(time: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int"))
