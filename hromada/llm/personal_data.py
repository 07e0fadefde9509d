"""Find and mask personal data in texts, in built-in DataFrame functions only.

Regular expressions propose spans, checksums and value ranges confirm them, and
words near a span raise its score. A span counts when its score reaches
``MIN_SCORE``: e-mail, IP, card and phone spans do on their own once confirmed,
weaker kinds only with a checksum or a telling word beside them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import fresh_name

MIN_SCORE = 0.5
# A word near a span, on either side, within so many characters.
NEAR = 40
NEAR_BONUS = 0.3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(found)), "")

    def step(total: Column, char: Column) -> Column:
        # The running state is twice the sum, plus 1 before an even place.
        digit = char.cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        even = total % 2 == 1
        return F.when(even, total - 1 + 2 * doubled).otherwise(total + 1 + 2 * digit)

    chars = F.filter(backwards, lambda c: c != "")
    return F.aggregate(chars, F.lit(0), step, lambda t: F.shiftright(t, 1) % 10 == 0)


def mod97(found: Column) -> Column:
    """Whether an account number passes the mod-97 check of ISO 7064."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    chars = F.filter(F.split(moved, ""), lambda c: c != "")

    def step(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(chars, F.lit(0), step, lambda rest: rest == 1)


def _octets(found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """One sort of personal data. ``pattern`` must not need more than linear time
    on long runs of its own characters, hence the possessive quantifiers and the
    look-behinds that fix where a match can start."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str


# Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers end where their country's length says, so that a word or
    number behind them is not taken in. Other countries may have any length."""
    def number(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"

    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    numbers = "|".join([*[number(*row) for row in IBAN_LENGTHS.items()], other])
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, 0.6, "ip|host|server|address"),
    # A run of digits, each at most one blank or hyphen apart, with 14 to 19 digits in all.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         luhn, 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
)
FURTHER = (
    Kind("iban", _iban_pattern(), mod97, 0.5, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
)
KINDS = BASE + FURTHER
SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(text: Column, found: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, from its matches and the text between them."""
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("found"))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        ok = part["found"].isNotNull() & kind.confirm(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(ok, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), place,
                         lambda state: state["spans"])

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR, F.lit(0))
        around = F.concat_ws(" ", F.substring(text, first + 1, span["start"] - first),
                             F.substring(text, span["end"] + 1, F.lit(NEAR)))
        bonus = F.when(F.lower(around).rlike(rf"\b(?:{kind.near})"), NEAR_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), (F.lit(kind.score) + bonus).alias("score"))

    spans = F.filter(F.transform(placed, scored), lambda s: s["score"] >= MIN_SCORE)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN_TYPE)).cast(SPAN_TYPE)


def personal_spans(text: Column) -> Column:
    """All personal data of a text: an array of ``start``, ``rank`` (of the kind),
    ``end``, ``kind`` and ``score``, by start and kind. Positions count characters
    from 0, the end is exclusive. NULL and empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    found = [_spans(text, F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)), i, k)
             for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document, from ``doc_id`` and ``text``.

    One row per input row: ``doc_id``, the number of e-mail addresses, IP
    addresses, card and phone numbers, ``base_sha256`` (hex digest of the list of
    these spans), ``spans`` (all spans as ``kind:start:end``, joined by commas) and
    ``scores`` in the same order. Repeated rows are kept; an empty table gives an
    empty result.
    """
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}")
              for k in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans become one mark. A column ``n_chars`` is brought up to date.
    """
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(before, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["parts"], F.array(mark))
        ).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def masked(spans: Column) -> Column:
        return F.aggregate(spans, start, cut, lambda s: F.concat(
            F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))

    spans = fresh_name(docs, "spans")
    found = docs.withColumn(spans, personal_spans(text))
    clean = found.withColumn("text", F.when(F.size(spans) > 0, masked(F.col(spans))).otherwise(text)).drop(spans)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(kind)))
    return clean.select(*[clean[f"`{c}`"] for c in docs.columns])


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data in all documents of a table folder."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
