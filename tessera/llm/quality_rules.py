"""Rule-based quality filter: one table of thresholds compiled into one projection.

Everything is a Spark expression over the row itself: no user functions and no
shuffle.  Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the a of and to in is that it for on with as was at by this are be from "
              "le la les des et un une en est que qui dans du au pour "
              "der die das und von zu den mit ist im ein eine nicht auf "
              "el los las y de un una por con para se del").split()

#: A text is kept when every measure lies within its bounds: (rule, measure, least, most).
#: Measures are the columns made by :func:`measures` and the ratios of :func:`ratios`.
THRESHOLDS = (
    ("mean_word_length", "chars_per_word", 2.0, 14.0),
    ("symbols", "symbols_per_word", None, 0.25),
    ("stop_words", "stop_word_share", 0.03, None),
    ("shouting", "exclamations_per_word", None, 0.2),
    ("repeated_lines", "dup_line_share", None, 0.3),
)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text.

    Windows are told apart by a 64-bit hash; two different ones of a text of n
    words meet with a chance below n^2 / 2^64.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(codes: Column) -> Column:
        placed = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("c"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["c"] == x["c"]).eqNullSafe(True) | (F.get(s, i + 1)["c"] == x["c"]).eqNullSafe(True))
        starts = F.sort_array(F.transform(let(placed, twice), lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

    repeats = let(windows, lambda codes: F.when(F.size(F.array_distinct(codes)) < F.size(codes), covered(codes)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(BLANKS))) > 0)

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"))

    of_lines = let(lines, lambda s: F.struct(F.size(s).cast("bigint").alias("n_lines"),
                                             (F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("n_dup_lines")))
    return docs.withColumns({"_w": let(words, counts), "_l": of_lines}).select(
        *(docs[c] for c in docs.columns), "_w.*", "_l.*",
        (F.length(text) - _without(text, BLANKS)).cast("bigint").alias("word_chars"),
        _without(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        _without(text, "!").cast("bigint").alias("n_exclamations"))


def ratios() -> dict[str, Column]:
    per_word = lambda name: F.try_divide(F.col(name), F.col("n_words"))
    return {"chars_per_word": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"),
            "stop_word_share": per_word("n_stop_words"), "exclamations_per_word": per_word("n_exclamations"),
            "dup_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines"))}


def verdicts(thresholds=THRESHOLDS) -> dict[str, Column]:
    """One boolean per rule: true when the text breaks it.  A ratio over nothing breaks no rule."""
    known, out = ratios(), {}
    for rule, measure, least, most in thresholds:
        value = known.get(measure, F.col(measure))
        broken = F.lit(False)
        if least is not None:
            broken = broken | (value < least)
        if most is not None:
            broken = broken | (value > most)
        out[f"fails_{rule}"] = F.coalesce(broken, F.lit(False))
    return out


def judge(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts, each rule's verdict, and ``kept``.

    ``base_failed`` marks texts under 20 words (empty and null ones too) and
    texts of which over 30% of the words stand in repeated 8-word windows.
    """
    counted = measures(docs.select("doc_id", "text")).drop("text")
    judged = counted.withColumns(verdicts(thresholds)).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    broken = [F.col(f"fails_{rule[0]}") for rule in thresholds]
    passes = ~F.array_contains(F.array(F.col("base_failed"), *broken), True)
    lead = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*lead, passes.alias("kept"), *(c for c in judged.columns if c not in lead))
