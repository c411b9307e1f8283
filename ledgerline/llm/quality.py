"""Quality rules as a table of thresholds, compiled into Spark projections.

All measures are built-in functions over one pass of a text's words; there is
no user function. A rule compares a measure, or its share of another, with a
limit. Change ``RULES`` to change the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Words that running text in the four supported languages can't do without.
STOP_WORDS = (
    "the of and to in is that with for was this are on by it be at from as an a "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch "
    "le la les de des et un une du en que qui dans pour par sur au est il ne pas "
    "el los las que y del se por con una su para es al lo como no"
).split()
REPEAT_WINDOW = 8

#: measure, measure it is divided by (or none), least and most allowed.
RULES = [
    ("word_chars", "n_words", 1.5, 25.0),
    ("n_symbols", "n_words", None, 0.5),
    ("n_shouts", "n_words", None, 0.3),
    ("n_dup_lines", "n_lines", None, 0.4),
    ("n_stop_words", "n_words", 0.02, None),
]


def _covered(starts: Column) -> Column:
    """Words that windows with these sorted starts cover."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-REPEAT_WINDOW).alias("last"))
    step = lambda state, start: F.struct(
        (state["words"] + F.least(F.lit(REPEAT_WINDOW), start - state["last"])).alias("words"), start.alias("last")
    )
    return F.aggregate(starts, begin, step)["words"]


def quality_measures(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The carried columns and all measures of every whole text; a null text has no words.

    ``n_repeat_words`` counts words inside windows of eight that occur again in
    the text; ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        *carry,
        F.array_remove(F.split(body, SPACE), "").alias("words"),
        filled.alias("lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"!!")).cast("long").alias("n_shouts"),
    )
    rows = rows.select(
        *carry,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_shouts",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.greatest(F.size("hashes") - (REPEAT_WINDOW - 1), F.lit(0))
    window = F.transform(F.slice("hashes", F.lit(1), last), lambda _, i: F.xxhash64(F.slice("hashes", i + 1, F.lit(REPEAT_WINDOW))))
    rows = rows.withColumn("windows", window).drop("hashes")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    other = lambda j: F.get("placed", j)["h"]
    again = F.filter("placed", lambda w, j: F.coalesce(w["h"] == other(j - 1), F.lit(False)) | F.coalesce(w["h"] == other(j + 1), F.lit(False)))
    starts = F.sort_array(F.transform(again, lambda w: w["i"]))
    return rows.withColumn("n_repeat_words", F.coalesce(_covered(starts), F.lit(0).cast("long"))).drop("placed")


def passes(rules: list[tuple] = RULES) -> Column:
    """Whether a row's measures keep to all rules."""
    verdict = F.lit(True)
    for measure, per, least, most in rules:
        value = F.col(measure) if per is None else F.col(measure) / F.greatest(F.col(per), F.lit(1))
        if least is not None:
            verdict &= value >= least
        if most is not None:
            verdict &= value <= most
    return verdict


def judge_quality(docs: DataFrame, carry: list[str], text: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """Measures, ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return quality_measures(docs, carry, text).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
