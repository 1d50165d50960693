"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import saved

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FALSE_REJECTION = 0.02   # most good documents of a stratum that all rules together may reject
CONFIDENCE = 0.95        # that this holds in every stratum
GRID = 200               # cutoffs of a rule: steps of 1 / GRID

# Each rule rejects values at or above its cutoff; a value over 1 counts as 1.
RULES = {
    "symbol_share": "n_symbols / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "word_length": "word_chars / n_words / 40",
}
# The lowest cutoff of each rule in steps: ordinary texts stay below a tenth, and below 12 characters a word.
STRICTEST = {"symbol_share": GRID // 10, "repeated_share": GRID // 10, "repeated_lines": GRID // 10, "word_length": 3 * GRID // 10}


def measured(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed in place of the text."""
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    first = docs.select(
        *kept,
        F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    hashed = first.select(
        *kept, "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))))
    # Only texts that repeat a window go on to sort their windows.
    pairs = windows.withColumn("pairs", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = pairs.withColumn("at", F.sort_array(F.transform(
        F.filter("pairs", lambda p, k: F.coalesce(p["h"] == F.get("pairs", k - 1)["h"], F.lit(False)) | F.coalesce(p["h"] == F.get("pairs", k + 1)["h"], F.lit(False))),
        lambda p: p["i"])))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")), lambda acc: acc["n"])
    counted = repeated.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def rule_step(rule: str) -> Column:
    """The rule's value in steps of the grid; 0 for a text without words."""
    return F.floor(F.when(F.col("n_words") > 0, F.least(F.expr(RULES[rule]), F.lit(1.0))).otherwise(0.0) * GRID)


def chance_of_so_few(errors: Column, trials: Column, rate: float) -> Column:
    """The exact binomial chance of at most `errors` errors in `trials` trials when each fails at `rate`."""
    odds = math.log(rate / (1 - rate))
    start = trials * math.log(1 - rate)
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(errors, F.lit(1))), F.struct(start.alias("log"), F.exp(start).alias("sum")),
        lambda acc, j: F.struct((acc["log"] + F.log((trials - j + 1) / j) + odds).alias("log"),
                                (acc["sum"] + F.exp(acc["log"] + F.log((trials - j + 1) / j) + odds)).alias("sum")),
        lambda acc: acc["sum"])
    return F.when(errors == 0, F.exp(start)).when(errors >= trials * rate, 1.0).otherwise(total)


def path_place() -> Column:
    """Where on the path of cutoffs a document is first rejected; null if it never is.

    The path takes one rule after the other from the cutoff 1 down to its strictest.
    """
    return F.least(*[F.when(rule_step(rule) >= STRICTEST[rule], (i + 1) * GRID - rule_step(rule)) for i, rule in enumerate(RULES)])


def proven_cutoffs(labelled: DataFrame, false_rejection: float = FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """One row (stratum, rule, cutoff in steps) per rule that is used in a stratum; labelled: stratum, the measures, quality.

    All rules are tested together, along one path of ever stricter cutoffs that
    is fixed before any label is seen.  Tests end at the first that fails, so the
    chance of a wrong proof need only be divided among the strata.  Of the proven
    places the one that rejects most bad documents is taken, the most lenient of
    equals.  With four strata, 217 good documents suffice if none is rejected.
    """
    places = labelled.select("stratum", (F.col("quality") == 1).alias("good"), path_place().alias("place")).groupBy("stratum", "place").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    along = Window.partitionBy("stratum").orderBy("place")
    tested = places.withColumn("trials", F.sum("good").over(Window.partitionBy("stratum"))).where("place IS NOT NULL").select(
        "stratum", "place", "trials", F.sum("good").over(along).alias("wrong"), F.sum("bad").over(along).alias("caught"))
    strata = max(1, labelled.select("stratum").distinct().count())
    proven = tested.withColumn("failed", chance_of_so_few(F.col("wrong"), F.col("trials"), false_rejection) > (1 - confidence) / strata)
    safe = proven.withColumn("stopped", F.max("failed").over(along)).where(~F.col("stopped") & (F.col("caught") > 0))
    chosen = safe.groupBy("stratum").agg(F.max_by("place", F.struct("caught", -F.col("place"))).alias("place"))
    cutoffs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.when(F.col("place") >= i * GRID, F.greatest(F.lit(STRICTEST[rule]), (i + 1) * GRID - F.col("place"))).alias("cutoff"))
                        for i, rule in enumerate(RULES)])
    return chosen.select("stratum", F.inline(cutoffs)).where("cutoff IS NOT NULL")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, the measures of every whole text, base_failed, and kept: no rule of its stratum rejects it.

    docs: doc_id, text and the stratum column; labels: doc_id and quality, 1 for
    good.  A null text has no words and fails the base rule.  A null stratum is a
    stratum of its own.  Labels that are null or name no document prove nothing;
    where too few good documents are labelled to prove a cutoff, only the base
    rule rejects.  Repeated rows are judged each; an empty table gives no rows.
    """
    all_measures = saved(measured(docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))), "measures")
    judged = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = proven_cutoffs(all_measures.where(~F.col("base_failed")).join(judged, "doc_id"))
    rules = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(rule_step(rule) >= F.try_element_at("cutoffs", F.lit(rule)), F.lit(False))
    return all_measures.join(rules, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with cutoffs proven on the labelled ones."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
