"""Personal data in texts: patterns propose spans, checks and nearby words decide.

Each kind has a pattern; its matches are located with built-in functions by
the lengths of the text between them. Addresses of mail and networks, payment
cards (Luhn) and phone numbers are certain once their check passes. Account
numbers (mod 97), access keys, passwords and tokens start from a score that
their check and words nearby raise or lower, and count from ``THRESHOLD`` on.

Patterns start only where a run of their characters starts or the last match
ended, and repeat possessively, so time stays linear in the text.

Defined results: a null or empty text has no spans; repeated rows give the
same spans; positions are code points, ends exclusive; other columns of the
input pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.words import bind

SPANS = "_pii_spans"
THRESHOLD = 0.6
NEAR = 40
MAIL = r"A-Za-z0-9._%+-"
#: Account numbers have a fixed length in every country that issues them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is a cheap pattern that any text with a match also has."""

    name: str
    pattern: str
    hint: str
    score: float = 1.0
    context: str = ""


def _account_pattern() -> str:
    """Country, check digits and as many characters as the country's numbers have, in groups of four.

    With an open length a match would take in a capital word after the number.
    """

    def rest(n: int) -> str:
        return rf"(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")

    return r"\b(?:" + "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}{rest(n - 4)}" for n, c in ACCOUNT_LENGTHS.items()) + r")\b"


BASE = (
    Kind("email", rf"(?:\G|(?<![{MAIL}]))[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
SCORED = (
    Kind("iban", _account_pattern(), r"\b[A-Z]{2}[0-9]{2}", 0.4, "iban|account|bank|konto|compte|cuenta"),
    Kind("access_key", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", "AKIA|ASIA", 0.7, "key|aws|access|secret"),
    Kind("secret", r"(?i)\b(?:password|passwd|pwd|secret|token|api_?key) ?[=:] ?[\"']?[^\s\"']{8,}+[\"']?", "[=:]", 0.4, "password|passwd|pwd|secret|token|key"),
)


def _passes(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind.name == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind.name == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind.name == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _mod_97(match: Column) -> Column:
    """The check of account numbers: country and check digits last, letters as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    digit = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda r, c: (r * F.when(c <= "9", 10).otherwise(100) + digit(c)) % 97
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1


def _score(kind: Kind, match: Column, around: Column) -> Column:
    score = F.lit(kind.score) + F.when(F.lower(around).rlike(kind.context), 0.2).otherwise(0.0)
    if kind.name == "iban":
        score = score + F.when(_mod_97(match), 0.4).otherwise(-0.4)
    if kind.name == "secret":
        score = score + F.when(match.rlike("[0-9]"), 0.2).otherwise(-0.2)
    return score


def _spans(kind: Kind, rank: int, text: Column) -> Column:
    """The kind's confirmed spans of one text as structs in text order."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def place(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(span)).alias("found"))

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
        return F.aggregate(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), start, place)["found"]

    def confirm(span: Column) -> Column:
        match = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        passed = _passes(kind, match)
        if kind.context:
            near = F.substring(text, F.greatest(span["start"] - NEAR, F.lit(0)) + 1, span["end"] - span["start"] + 2 * NEAR)
            passed = passed & (_score(kind, match, near) >= THRESHOLD - 1e-9)
        return passed

    named = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = F.transform(F.filter(bind(matches, locate), confirm), named)
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with an added array of (start, rank, end, kind) structs, ordered by start and kind."""
    kinds = BASE + SCORED
    all_spans = lambda body: F.sort_array(F.concat(*[_spans(k, i, body) for i, k in enumerate(kinds)]))
    return documents.withColumn(SPANS, bind(F.coalesce(F.col(text), F.lit("")), all_spans))


def _joined(spans: Column) -> Column:
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; overlapping spans by the first's."""

    def masked(body: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(s: Column, x: Column) -> Column:
            piece = F.concat(
                F.substring(body, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))),
                F.when(x["start"] >= s["at"], F.concat(F.lit("<"), x["kind"], F.lit(">"))).otherwise(""),
            )
            return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["parts"], F.array(piece)).alias("parts"))

        tail = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(body, s["at"] + 1, F.length(body)))
        return F.aggregate(F.col(SPANS), start, step, tail)

    # A document's own columns travel as one struct, so that none clashes with the spans.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(text).alias("text"))
    body = F.when(F.size(SPANS) > 0, bind(F.col("text"), masked)).otherwise(F.col("text"))
    own = [body.alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns]
    return find_personal_data(whole).select(*own)


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    spans = F.col(SPANS)
    n = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE))
    return found.select(
        "doc_id", *[n(k.name) for k in BASE], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )
