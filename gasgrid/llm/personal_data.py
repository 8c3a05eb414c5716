"""Personal data in texts: where it stands, how sure that is, and texts without it.

Patterns propose spans, checks confirm them (Luhn for card numbers, the mod-97 rule for account
numbers, number ranges and digit counts), and words shortly before or after a span raise its score; the
members of a list share theirs. Spans of the first four kinds that pass their check always stay; the others
need the threshold. Everything is DataFrame expressions; the patterns never backtrack over a run of characters, so a text that is one
long run costs no more than ordinary prose.

Offsets count code points, ends exclusive. Defined results: a null or empty text has no spans;
repeated rows give repeated results; columns other than ``doc_id`` and ``text`` are not read unless a
text is rewritten, and then they are passed on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, texts

THRESHOLD = 0.5
#: Characters before and after a span that are searched for context words.
CONTEXT = 40
#: What stands between the members of a list.
LISTED = r"^[\s,;/|&]*+(?:(?:and|or)\s++)?$"
#: Characters of an account number, by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Luhn's rule: from the right, every second digit doubled, its digits added."""
    back = F.reverse(digits(match))
    doubled = F.translate(back, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(back)), F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 1, F.substring(back, i, F.lit(1))).otherwise(
            F.substring(doubled, i, F.lit(1))).cast("int"))
    return F.length(back).between(16, 19) & (total % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """Account numbers: with the first four characters last and letters as 10 to 35, the whole
    number leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(turned, "(?!$)"), F.lit(0), lambda n, c: F.when(
        c.between("0", "9"), (n * 10 + c.cast("int")) % 97).otherwise(
        (n * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: object
    score: float
    context: str
    #: A string that every match has; texts without it are not searched.
    sign: str = ""
    always: bool = True


ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
                   for n, codes in ACCOUNT_LENGTHS.items())
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, r"\bip\b|host|server|address", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(8, 15), 0.7, "phone|tel|call|mobile", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})(?![A-Za-z0-9])",
         passes_mod_97, 0.8, "iban|account|bank|konto|compte", always=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social|security|tax", "-",
         always=False),
)
BASE = tuple(k.name for k in KINDS if k.always)
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


#: Items that a fold puts in one array before it starts the next.
SLICE = 512


def fold(items: Column, start: Column, step: Callable[[Column, Column], Column],
         emptied: Callable[[Column, Column], Column]) -> Column:
    """States of a fold over an array, one for each slice of it.

    What a state gathers in arrays is copied with every step, so a long text would take time in the square
    of its matches. The fold of each slice starts from ``emptied``, the last state without what it gathered.
    """
    size = F.lit(SLICE)
    # The items are bound to a name, or they would be computed again for each slice.
    slices = F.get(F.transform(F.array(items), lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_items), F.lit(1)) - 1) / size).cast("int")),
        lambda i: F.slice(all_items, i * size + 1, size))), F.lit(0))
    return F.aggregate(slices, F.array(start), lambda so_far, part: F.concat(so_far, F.array(
        F.aggregate(part, emptied(F.element_at(so_far, -1), part), step))))


def spans_of(kind: Kind, text: str, matches: Column) -> Column:
    """Confirmed spans of one kind: the parts between the matches give the offsets.

    Matches with nothing but separators between them are a list, and one context word serves all.
    """
    after = F.regexp_extract_all(
        text, F.lit(rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT}}}))"), F.lit(1))
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"),
                         after.alias("after"))
    start = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"),
        F.array().cast("array<struct<start:int,end:int>>").alias("listed"),
        F.array().cast(SPAN).alias("found"))

    def scored(listed: Column, score: float) -> Column:
        if not kind.always and score < THRESHOLD:
            return F.array().cast(SPAN)
        return F.transform(listed, lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(score).alias("score")))

    def closed(so_far: Column) -> Column:
        return F.when(F.size(so_far["listed"]) == 0, so_far["found"]).otherwise(F.concat(
            so_far["found"], F.when(so_far["near"], scored(
                so_far["listed"], min(round(kind.score + 0.2, 2), 1.0))).otherwise(
                scored(so_far["listed"], kind.score))))

    def last(part: Column) -> Column:
        return F.substring(part, -CONTEXT, CONTEXT)

    def step(so_far: Column, x: Column) -> Column:
        match, gap = x["match"], x["gap"]
        begin = so_far["at"] + F.length(gap)
        end = begin + F.coalesce(F.length(match), F.lit(0))
        before = last(F.concat(so_far["before"], last(gap)))
        near = F.coalesce(F.lower(F.concat(before, F.lit("\n"), x["after"])).rlike(kind.context),
                          F.lit(False))
        goes_on = gap.rlike(LISTED)
        listed = F.when(goes_on, so_far["listed"]).otherwise(F.array())
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), last(F.concat(before, F.coalesce(match, F.lit("")))).alias("before"),
            ((goes_on & so_far["near"]) | near).alias("near"),
            F.when(match.isNotNull() & kind.check(match), F.concat(listed, span)).otherwise(
                listed).alias("listed"),
            F.when(goes_on, so_far["found"]).otherwise(closed(so_far)).alias("found"))

    def emptied(so_far: Column, _=None) -> Column:
        return so_far.withField("found", F.array().cast(SPAN))

    def gathered(states: Column) -> Column:
        rest = F.transform(F.slice(states, -1, 1), lambda x: closed(emptied(x)))
        return F.flatten(F.concat(F.transform(states, lambda x: x["found"]), rest))

    # Bound to a name again, as it is used twice.
    found = F.get(F.transform(F.array(fold(steps, start, step, emptied)), gathered), F.lit(0))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPAN))


def find_spans(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """The frame with a column of (kind, start, end, score), ordered by kind, then start."""
    names = [f"__{k.name}" for k in KINDS]
    found = docs.withColumns({n: F.when(
        F.contains(F.col(text), F.lit(k.sign)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")) for n, k in zip(names, KINDS, strict=True)})
    return found.withColumn(into, F.concat(*[
        spans_of(k, text, F.col(n)) for n, k in zip(names, KINDS, strict=True)])).drop(*names)


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; overlapping spans
    become one mark. ``n_chars`` follows the new text."""
    # Packed in one column, the input's columns can't clash with those of the search.
    found = find_spans(docs.select(F.struct("*").alias("row"), "text"))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    nothing = F.array().cast("array<string>").alias("parts")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("from"), F.lit("").alias("section"), nothing)

    def next_section(so_far: Column, part: Column) -> Column:
        """The text up to the last of the next spans: a short one is faster to cut than the whole."""
        at = so_far["at"]
        end = F.greatest(at, F.array_max(F.transform(part, lambda s: -s["back"])))
        return F.struct(at.alias("at"), at.alias("from"), F.substring("text", at + 1, end - at).alias("section"),
                        nothing)

    def step(so_far: Column, s: Column) -> Column:
        at, end, section = so_far["at"], -s["back"], so_far["section"]
        return F.struct(F.greatest(at, end).alias("at"), so_far["from"].alias("from"), section.alias("section"), F.when(
            s["start"] >= at, F.concat(so_far["parts"], F.array(
                F.substring(section, at - so_far["from"] + 1, s["start"] - at),
                F.concat(F.lit("<"), s["kind"], F.lit(">"))))).otherwise(
            so_far["parts"]).alias("parts"))

    def written(states: Column) -> Column:
        return F.concat(F.array_join(F.flatten(F.transform(states, lambda x: x["parts"])), ""),
                        F.substr("text", F.element_at(states, -1)["at"] + 1))

    states = fold(ordered, start, step, next_section)
    clean = F.get(F.transform(F.array(states), written), F.lit(0))
    new = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text"))
    return new.select(F.col("row").withField("text", F.col("text")).withField(
        "n_chars", F.length("text").cast("long")).alias("row")).select("row.*")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_spans(texts(read(spark, folder, "documents")))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *map(count_of, BASE),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"))
