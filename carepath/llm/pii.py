"""Finding and masking personal data.

Regular expressions propose spans.  A validator confirms those that carry a
checksum: card numbers by Luhn's, bank account numbers (IBAN) by the remainder
of 97.  Words shortly before a span raise its score, which some kinds need in
order to count: a run of digits is a social security number only where the text
says so, a string with digits a secret only after a word such as ``password``.

Only DataFrame expressions are used, so every text is handled whole and in
place, without a shuffle.  A text is first tested for the kind at all; only then
is it split at the matches, and the lengths of the pieces give the positions.
Patterns start at the beginning of a run of characters and never give any back,
which keeps the time in proportion to the length even for one endless word.

Defined cases: a null text is an empty one and has no spans; positions count
code points from 0, ends exclusive; spans of different kinds may overlap, those
of one kind don't; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40  # characters before a span in which context words count
BLOCK = 256   # lengths summed at a time for the positions
ACCEPTED = 0.5
SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``hint`` is a cheaper test for texts that have none,
    ``confirm`` checks a match, ``score`` and ``context`` decide on the rest."""

    name: str
    pattern: str
    hint: str
    confirm: object = None
    score: float = 0.8
    context: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid last digit by Luhn's rule."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & luhn(_digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def mod97(account: Column) -> Column:
    """Whether an IBAN leaves 1 when its rearranged number is divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), a * 10 + c.cast("int")).otherwise(a * 100 + F.ascii(c) - 55) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


# Characters of an IBAN by country: those of the registry and those in use without an entry.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """IBANs of their country's length, in one piece or in groups of four.

    Other countries may have any length, but end before an IBAN of these.
    """
    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{left}}}" if left else "")

    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    by_length = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, c in IBAN_LENGTHS.items())
    other = (rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?(?!(?:{known})[0-9]{{2}})[A-Z0-9]{{4}}){{2,7}}"
             r"(?: ?[A-Z0-9]{1,3})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{by_length}|{other})\b"


LOCAL = "A-Za-z0-9._%+-"
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", _octets),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", r"[0-9](?:[ -]?[0-9]){13}", _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _phone),
)
_SECRET_WORDS = r"(?i)(?:password|passwd|token|secret|api[ _-]?key|access[ _-]?key)"
MORE_KINDS = (
    Kind("iban", _iban_pattern(), r"\b[A-Z]{2}[0-9]{2}[ A-Z0-9]", mod97),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"[0-9]-[0-9]{2}-[0-9]", None, 0.3,
         r"(?i)\b(?:ssn|social security|tax id)\b"),
    Kind("access_key", r"\bA[KS]IA[A-Z0-9]{16}\b", r"A[KS]IA[A-Z0-9]"),
    Kind("secret", r"(?<![\w+/-])(?:(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{12,}+|[A-Z]{16,}+\b)=*+", _SECRET_WORDS, None, 0.3,
         rf"{_SECRET_WORDS}\W*$"),
)
KINDS = BASE_KINDS + MORE_KINDS


def _positions(lengths: Column) -> Column:
    """Running totals of an array of lengths, each including its own element.

    Whole blocks are summed first, so an element adds up the blocks before its
    own and the elements before it there, not everything from the beginning.
    """
    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0), lambda a, x: a + x)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
                         lambda b: total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
    return F.transform(F.arrays_zip(lengths.alias("n")), lambda _, i: (
        total(F.slice(blocks, F.lit(1), F.floor(i / BLOCK).cast("int")))
        + total(F.slice(lengths, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1))))


def _spans_of(docs: DataFrame, kind: Kind, number: int) -> DataFrame:
    """Add ``__spans<number>``: the confirmed spans of one kind in ``__text``."""
    none = F.array().cast(SPANS)
    has = F.col("__text").rlike(kind.hint)
    docs = docs.withColumn("__hits", F.when(has, F.regexp_extract_all("__text", F.lit(kind.pattern), 0)))
    docs = docs.withColumn("__between", F.when(F.size("__hits") > 0, F.split("__text", kind.pattern, -1)))
    lengths = F.zip_with(F.slice("__between", F.lit(1), F.size("__hits")), "__hits",
                         lambda a, b: F.length(a) + F.length(b))
    docs = docs.withColumn("__lengths", lengths)
    docs = docs.withColumn("__ends", F.when(F.size("__hits") > 0, _positions(F.col("__lengths"))))
    ok = kind.confirm or (lambda match: F.lit(True))
    # The end of each piece with its match; as many as CONTEXT of them always reach far enough back.
    pieces = F.zip_with(F.slice("__between", F.lit(1), F.size("__hits")), "__hits",
                        lambda a, b: F.right(F.concat(F.right(a, F.lit(CONTEXT)), b), F.lit(CONTEXT)))
    docs = docs.withColumn("__pieces", F.when(F.size("__hits") > 0, pieces) if kind.context else F.lit(None))

    def span(match: Column, i: Column) -> Column:
        end = F.get("__ends", i)
        score = F.lit(kind.score)
        if kind.context:
            earlier = F.array_join(F.slice("__pieces", F.greatest(i - CONTEXT, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT))), "")
            near = F.right(F.concat(earlier, F.right(F.get("__between", i), F.lit(CONTEXT))), F.lit(CONTEXT))
            score += F.when(near.rlike(kind.context), 0.5).otherwise(0.0)
        return F.when(ok(match), F.struct((end - F.length(match)).alias("start"), F.lit(number).alias("kind"),
                                          end.alias("end"), score.alias("score")))

    found = F.filter(F.transform("__hits", span), lambda s: s.isNotNull() & (s["score"] >= ACCEPTED))
    return (docs.withColumn(f"__spans{number}", F.coalesce(F.when(F.size("__hits") > 0, found).cast(SPANS), none))
            .drop("__hits", "__between", "__lengths", "__ends", "__pieces"))


def find_spans(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: start, kind (its number in ``kinds``), end and score of all
    personal data in ``text``, by start and then by kind."""
    found = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    for number, kind in enumerate(kinds):
        found = _spans_of(found, kind, number)
    every = F.concat(*[F.col(f"__spans{i}") for i in range(len(kinds))])
    return (found.withColumn("spans", F.array_sort(every))
            .drop("__text", *[f"__spans{i}" for i in range(len(kinds))]))


def describe(spans: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_spans(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace all personal data in ``text`` by its kind in angle brackets.

    Overlapping spans are taken out together and named after the first.
    """
    names = F.array(*[F.lit(f"<{k.name.upper()}>") for k in kinds])
    docs = find_spans(docs, text, kinds)
    reached = F.transform("spans", lambda s, i: F.coalesce(
        F.array_max(F.transform(F.slice("spans", F.lit(1), i), lambda t: t["end"])), F.lit(0)))
    docs = docs.withColumn("__from", reached)
    parts = F.transform("spans", lambda s, i: F.when(s["start"] >= F.get("__from", i), F.concat(
        F.substr(F.col(text), F.get("__from", i) + 1, s["start"] - F.get("__from", i)),
        F.get(names, s["kind"]))).otherwise(""))
    tail = F.substr(F.col(text), F.array_max(F.transform("spans", lambda s: s["end"])) + 1)
    return (docs.withColumn(text, F.when(F.size("spans") > 0, F.concat(F.array_join(parts, ""), tail))
                            .otherwise(F.col(text))).drop("spans", "__from"))
