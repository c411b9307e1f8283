"""Find secrets in texts, and parts of credentials that only mean something together.

Some patterns are telling enough alone: a value assigned to a password, an
access key's fixed prefix, a long hexadecimal string. Others are weak: many
texts name a user, an address or a string of mixed characters. A weak part is
reported only if the rest of a credential stands near it: an identifier needs a
secret, a secret needs an identifier, and an endpoint needs both.

Patterns run in one projection. The parts of each distinct text are then joined
by where they stand: on stretches of the text first, so the join never pairs
what is far apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.tables import bounded_broadcast, kept

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
_IS = r"""["']?\x20*[:=]\x20*["']?"""
_OPAQUE = "A-Za-z0-9+/_-"


@dataclass(frozen=True)
class Part:
    """A pattern, the role of what it finds, and the code points that its ``group`` needs."""

    name: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    weak: bool = False


#: Parts of credentials, in the order in which those that start together are listed.
PARTS = [
    Part("assign", SECRET, rf"((?i:password|passwd|secret|token|api_?key)){_IS}([A-Za-z0-9+/_.=-]+)", 2, 12),
    Part("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Part("hex", SECRET, "[0-9a-f]{16,}"),
    Part("login", IDENTIFIER, rf"\b(?i:user|username|user_name|login|account|client_id){_IS}[A-Za-z0-9._@+-]{{3,}}", weak=True),
    Part("endpoint", ENDPOINT, rf"""\b(?:[a-z][a-z0-9]*+://[^\s"'<>]+|(?i:host|hostname|server|endpoint|url){_IS}[A-Za-z0-9.:/-]{{4,}})""", weak=True),
    # Twenty characters or more, among them a digit, a capital and a small letter.
    Part(
        "opaque", SECRET,
        rf"(?<![{_OPAQUE}])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[{_OPAQUE}]{{20,}}+={{0,2}}", weak=True,
    ),
]
#: Roles that must stand near a weak part for it to be reported.
NEEDS = {IDENTIFIER: [SECRET], SECRET: [IDENTIFIER], ENDPOINT: [IDENTIFIER, SECRET]}
#: Code points that parts of one credential may be apart.
SCOPE = 200
_SPANS = "array<struct<start: int, part: int, end: int>>"


def _places(text: Column, number: int) -> Column:
    """Where a part's matches stand: start, the part's number and end (exclusive) in code points."""
    part = PARTS[number]
    whole = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else whole
    # The text between two matches, each match, and what of it is measured; after the last match there is text only.
    pieces = F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def place(found: Column, piece: Column) -> Column:
        start = found["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(F.coalesce(piece["whole"], F.lit("")))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("part"), end.alias("end")))
        fits = F.char_length(piece["value"]) >= part.least
        return F.struct(end.alias("at"), F.when(fits, F.concat(found["spans"], span)).otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    places = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda found: found["spans"])
    return F.when(text.rlike(part.pattern), places).otherwise(none)


def _all_places(text: Column, weak: bool) -> Column:
    return F.sort_array(F.concat(*(_places(text, i) for i, p in enumerate(PARTS) if p.weak == weak)))


def _role(part: Column) -> Column:
    return F.element_at(F.array(*(F.lit(p.role) for p in PARTS)), part + 1)


def _linked(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``linked``, the weak parts of each text that have the rest of a credential near them."""
    texts = texts.groupBy("text_key").agg(F.first("strong").alias("strong"), F.first("weak").alias("weak"))
    part = texts.select("text_key", F.explode(F.concat("strong", "weak")).alias("p")).select("text_key", "p.*")
    weak = texts.select("text_key", F.explode("weak").alias("p")).select("text_key", "p.*")
    # Each weak part looks into every stretch that its scope touches; others are found where they start and where they end.
    stretch = lambda at: F.floor(at / SCOPE)
    near = weak.withColumn("stretch", F.explode(F.sequence(stretch(F.col("start") - SCOPE), stretch(F.col("end") + SCOPE))))
    other = part.select(
        "text_key", F.col("start").alias("from"), F.col("end").alias("to"), _role(F.col("part")).alias("role"),
        F.explode(F.array_distinct(F.array(stretch(F.col("start")), stretch(F.col("end"))))).alias("stretch"),
    )
    apart = F.greatest(F.col("from") - F.col("end"), F.col("start") - F.col("to"))
    met = near.join(other, ["text_key", "stretch"]).where(apart.between(0, SCOPE))
    roles = met.groupBy("text_key", "start", "part", "end").agg(F.collect_set("role").alias("roles"))
    needed = F.element_at(F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for kv in NEEDS.items() for x in kv)), _role(F.col("part")))
    whole = roles.where(F.size(F.array_except(needed, "roles")) == 0)
    return whole.groupBy("text_key").agg(F.collect_list(F.struct("start", "part", "end")).alias("linked"))


def scan_credentials(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The carried columns of each row, with ``strong`` and ``spans`` of its whole text.

    Both list spans (start, part, end) by start: the strong parts, and these with
    the weak parts that belong to a credential. ``part`` counts in ``PARTS``,
    places are code points from 0, the end exclusive. Parts of one kind don't
    overlap, and weak parts leave out what a strong one covers. Null and empty
    texts have none. Carried columns named like a new one are left out.
    """
    carried = [F.col(f"`{c}`") for c in carry if c.lower() not in ("strong", "spans")]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = F.struct(F.xxhash64(whole).alias("hash"), F.char_length(whole).alias("size"))
    found = docs.select(F.struct(*carried).alias("row"), key.alias("text_key"), _all_places(whole, False).alias("strong"), _all_places(whole, True).alias("weak"))
    found = kept(found, "parts")
    covered = lambda w: F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    found = found.withColumn("weak", F.filter("weak", lambda w: ~covered(w)))
    # One weak part alone is no credential.
    linked = kept(_linked(found.where((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1)).select("text_key", "strong", "weak")), "linked")
    spans = F.sort_array(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans")
    return found.join(bounded_broadcast(linked), "text_key", "left").select("row.*", "strong", spans)


def spans_text(spans: Column) -> Column:
    """Spans as text: ``name:start:end`` each, comma-joined."""
    names = F.array(*(F.lit(p.name) for p in PARTS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["part"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_part(spans: Column, name: str) -> Column:
    """How many of the spans are of the part with this name."""
    number = next(i for i, p in enumerate(PARTS) if p.name == name)
    return F.size(F.filter(spans, lambda s: s["part"] == number)).cast("long")
