"""Personal data in texts, found and masked with Spark SQL expressions alone.

A regular expression proposes the spans of each kind, a validator confirms them (digit counts, byte
ranges, the Luhn check, the mod-97 check), and words shortly before a span adjust its score. Patterns
take runs whole and start only where a run starts, so that their cost stays linear in the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``needs`` is a cheap test of the whole text; ``base`` spans stay whatever their score."""

    name: str
    needs: str
    pattern: str
    valid: str
    context: str
    score: float
    base: bool = True


_DIGITS = "regexp_replace(x, '[^0-9]', '')"
_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (c, i) -> CASE WHEN c = '' THEN 0 WHEN i % 2 = 0 THEN cast(c AS int) "
    "ELSE cast(c AS int) * 2 - IF(cast(c AS int) > 4, 9, 0) END), 0, (a, b) -> a + b) % 10 = 0"
)
#: An account number with its first four characters moved to the end, letters counting 10 to 35, leaves 1 modulo 97.
_MOD97 = (
    "aggregate(split(concat(substring(replace(x, ' ', ''), 5), substring(x, 1, 4)), ''), 0, (a, c) -> CASE WHEN c = '' THEN a "
    "WHEN c <= '9' THEN (a * 10 + cast(c AS int)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END) = 1"
)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = (
    Kind("email", "contains(text, '@')", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "e-?mail|contact|write to", 0.9),
    Kind("ip", "text rlike '[0-9][.][0-9]'", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", rf"x rlike '^(?:{_BYTE}[.]){{3}}{_BYTE}$'", "address|host|server|login", 0.6),
    Kind("card", "text rlike '[0-9][0-9 -]{14}'", r"[0-9](?:[\x20-]?[0-9])++", f"CASE WHEN length({_DIGITS}) BETWEEN 16 AND 19 THEN {_LUHN} ELSE false END", "card|visa|payment|credit", 0.8),
    Kind("phone", "contains(text, '+')", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15", "phone|tel|call|fax|mobile", 0.7),
    Kind("iban", "text rlike '[A-Z]{2}[0-9]{2}'", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _MOD97, "iban|account|bank|konto", 0.8, base=False),
    Kind("national_id", "text rlike '[0-9]{3}-[0-9]{2}-[0-9]{4}'", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "NOT x rlike '^(?:000|666|9)|-00-|-0000$'", "ssn|social security|identity|passport", 0.3, base=False),
)


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def _pieces(pattern: str) -> str:
    """The text between matches, each with the match after it; the last has none."""
    return f"zip_with(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0), (gap, x) -> named_struct('gap', gap, 'x', x))"


def _about(condition: str, value: str) -> str:
    """A validator's condition on ``x``, asked of ``value``."""
    return re.sub(r"\bx\b", value, condition)


def _spans(kind: Kind) -> Column:
    """The confirmed spans of a kind in ``text``: start, end (exclusive), value and score.

    The pieces between matches and the matches themselves give each span's place.
    """
    pattern = _quoted(kind.pattern)
    known = (
        f"aggregate({_pieces(pattern)}, "
        "named_struct('at', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint, value: string>>)), "
        "(acc, m) -> named_struct('at', acc.at + length(m.gap) + coalesce(length(m.x), 0), 'spans', "
        "IF(m.x IS NULL, acc.spans, array_append(acc.spans, named_struct('start', acc.at + length(m.gap), 'end', acc.at + length(m.gap) + length(m.x), 'value', m.x)))), "
        "acc -> acc.spans)"
    )
    valid = _about(kind.valid, "s.value")
    near = f"substring(text, cast(greatest(s.start - {CONTEXT_CHARS}, 0) + 1 AS int), cast(least(s.start, {CONTEXT_CHARS}) AS int)) rlike '(?i){kind.context}'"
    scored = (
        f"transform(filter({known}, s -> {valid}), s -> named_struct('kind', '{kind.name}', 'start', s.start, 'end', s.end, 'value', s.value, "
        f"'score', cast({kind.score} + IF({near}, 0.3, 0) AS double)))"
    )
    kept = scored if kind.base else f"filter({scored}, s -> s.score >= {LEAST_SCORE})"
    return F.expr(f"CASE WHEN {kind.needs} THEN {kept} ELSE cast(array() AS array<struct<kind: string, start: bigint, end: bigint, value: string, score: double>>) END")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``: all spans by kind, then place, in code points.

    A null or empty text has none. Spans of different kinds may overlap. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.select("doc_id", F.concat(*[_spans(kind) for kind in KINDS]).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` returns replaced by the name of its kind, as in ``[EMAIL]``.

    Overlapping spans are masked as one, named after the first, or the longest of those that start there. A null
    text stays null, and other columns are kept; ``n_chars``, if there is one, follows the new text.
    """
    text = F.col("text")
    # Sorted by start, longer ones first.
    spans = F.array_sort(F.transform(F.concat(*[_spans(kind) for kind in KINDS]), lambda s: F.struct(s["start"], (-s["end"]).alias("until"), s["kind"])))
    state = lambda at, parts: F.struct(at.alias("at"), parts.alias("parts"))
    gap = lambda acc, s: F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
    masked = F.aggregate(
        spans,
        state(F.lit(0).cast("long"), F.array().cast("array<string>")),
        lambda acc, s: F.when(s["start"] < acc["at"], state(F.greatest(acc["at"], -s["until"]), acc["parts"])).otherwise(
            state(-s["until"], F.concat(acc["parts"], F.array(gap(acc, s), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))),
    )
    docs = docs.withColumn("text", masked)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
