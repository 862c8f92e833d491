"""Personal data in whole texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything here is a column expression, so Spark evaluates it inside its own
tasks. Repetitions are possessive (`++`), which keeps each pattern linear in the
length of a text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


class Kind(NamedTuple):
    """A kind of personal data: where to look for it, what confirms a find, and how much that says by itself."""

    name: str
    hint: str
    pattern: str
    confirm: str
    score: float
    context: str


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DIGITS = "length(regexp_replace(v, '[^0-9]', ''))"
_MOD_97 = (
    "aggregate(split(concat(substring(replace(v, ' ', ''), 5), substring(replace(v, ' ', ''), 1, 4)), ''), 0,"
    " (a, c) -> case when c = '' then a when c < 'A' then (a * 10 + cast(c as int)) % 97 else (a * 100 + ascii(c) - 55) % 97 end) = 1"
)

#: Characters of an account number, spaces aside, and the countries whose numbers have so many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in _IBAN_LENGTHS.items())

#: Kinds that always count; in this order when they begin at the same place.
BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact|write"),
    Kind("ip", "[0-9][.][0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"v rlike '^{_BYTE}([.]{_BYTE}){{3}}$'", 0.6, "ip|address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", f"{_DIGITS} between 14 and 19 and luhn_check(regexp_replace(v, '[^0-9]', ''))", 0.8, "card|visa|credit|pay"),
    Kind("phone", "[+]", r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 10 and 15", 0.6, "phone|tel|call|mobile|fax"),
)
#: Kinds that count where a checksum or a word nearby raises their score enough.
FURTHER_KINDS = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", _MOD_97, 0.8, "iban|account|bank"),
    Kind("number", "[0-9]", r"(?<![0-9+])\(?[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 9 and 15", 0.3, "phone|tel|call|mobile|fax|passport|ssn"),
    Kind("secret", "[0-9a-f]{32}", r"(?<![0-9A-Za-z])[0-9a-f]{32,}+(?![0-9A-Za-z])", "true", 0.3, "token|secret|password|key"),
)
#: Score from which a span counts, what a word nearby adds, and how many characters before the span are near.
LEAST, CONTEXT_BONUS, NEAR = 0.5, 0.3, 30


_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,score:double>"


def _scan(items: str, element: str, upto: str, new: str) -> str:
    """SQL that walks an array and gathers new elements while it keeps count of a place in the text.

    For each item `m`, `upto` is the place reached and `new` an array of elements to add,
    both in terms of `a.at`, the place reached before. Elements are gathered in stretches
    of 256, since adding to a list copies it.
    """
    return (
        f"transform(array({items}), z -> aggregate(sequence(0, size(z) div 256),"
        f" struct(0L as at, cast(array() as array<array<{element}>>) as found), (o, i) -> aggregate(slice(z, i * 256 + 1, 256),"
        f" struct(o.at as at, cast(array() as array<{element}>) as found),"
        f" (a, m) -> struct({upto} as at, concat(a.found, {new}) as found),"
        f" a -> struct(a.at as at, concat(o.found, array(a.found)) as found)),"
        f" o -> struct(o.at as at, flatten(o.found) as found)))[0]"
    )


def _spans(text: str, kind: Kind, rank: int) -> str:
    """SQL for the confirmed spans of one kind, leftmost first and without overlaps.

    Splitting at the pattern gives the stretches between its matches, whose lengths
    tell where each match begins.
    """
    pattern = "r'" + kind.pattern + "'"
    none = f"cast(array() as array<{_SPAN}>)"
    stretches = (
        f"zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), (g, v) -> struct(length(g) as gap, v as v,"
        f" v is not null and coalesce({kind.confirm}, false) as good))"
    )
    start = "a.at + m.gap"
    near = f"substring({text}, cast(greatest(1, {start} - {NEAR - 1}) as int), cast(least({NEAR}, {start}) as int))"
    span = (
        f"if(m.good, array(struct({start} as start, {rank} as rank, {start} + length(m.v) as end, '{kind.name}' as kind,"
        f" least(1D, {kind.score}D + if({near} rlike '(?i)\\\\b({kind.context})', {CONTEXT_BONUS}D, 0D)) as score)), {none})"
    )
    found = _scan(stretches, _SPAN, f"{start} + coalesce(length(m.v), 0)", span)
    return f"if({text} rlike '{kind.hint}', {found}.found, {none})"


def _personal_spans() -> str:
    """SQL for all spans of personal data in the column `text`, by start."""
    text = "coalesce(text, '')"
    base = "concat(" + ", ".join(_spans(text, k, r) for r, k in enumerate(BASE_KINDS)) + ")"
    more = "concat(" + ", ".join(_spans(text, k, r) for r, k in enumerate(FURTHER_KINDS, len(BASE_KINDS))) + ")"
    clear = f"filter(f.more, s -> s.score >= {LEAST} and not exists(f.base, b -> b.start < s.end and s.start < b.end))"
    return f"transform(array(struct({base} as base, {more} as more)), f -> array_sort(concat(f.base, {clear})))[0]"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text: one row (doc_id, spans) per row of `docs`.

    Spans come by start: start, rank of the kind, end, kind and score. Positions
    count characters from 0, and the end is the first one after the span. A
    further kind never overlaps a base kind. Null and empty texts have no spans. Rows that lack or repeat a doc_id are
    treated like any other; other columns of `docs` are ignored.
    """
    return docs.select("doc_id", F.expr(_personal_spans()).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind in brackets; null texts stay null.

    Of spans that overlap, the first one's kind is shown. All other columns stay.
    """
    piece = "substring(text, cast(a.at + 1 as int), cast(m.start - a.at as int))"
    pieces = _scan("spans", "string", "greatest(a.at, m.end)", f"if(m.start >= a.at, array({piece}, concat('[', upper(m.kind), ']')), array())")
    rest = "substring(text, cast(p.at + 1 as int), length(text))"
    masked = f"transform(array({pieces}), p -> concat(array_join(p.found, ''), {rest}))[0]"
    return docs.withColumn("text", F.expr(f"transform(array({_personal_spans()}), spans -> {masked})[0]"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k.name}')) as bigint)").alias(f"n_{k.name}") for k in BASE_KINDS]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
