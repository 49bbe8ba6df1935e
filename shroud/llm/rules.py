"""Quality rules with a guaranteed bound on how many good documents they reject.

Each rule rejects texts whose value (symbols per word, share of capitals, ...) exceeds a cutoff.
Cutoffs are chosen per stratum (language) on documents labelled good or bad: a cutoff may be used
only if the exact binomial test shows, at level ``CONFIDENCE``, that it rejects fewer than the
allowed share of good documents. The level is divided by the number of cutoffs, rules and strata
tried (Bonferroni), and the allowed share by the number of rules, so both hold for all rules
together. Where labels are too few to show this, the rule stays off and keeps the documents.

Fixed rules come first: texts under ``MIN_WORDS`` words, or with over ``MAX_REPEATED`` percent of
words in 8-word windows found twice or more, always fail. Null texts count as empty and fail.
Repeated rows are judged alike. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
MIN_WORDS, MAX_REPEATED = 20, 30
#: Good documents that all rules together may reject, and the chance that a stratum exceeds it.
FALSE_REJECTIONS, CONFIDENCE = 0.05, 0.05
#: Strata with cutoffs of their own; all other values, null included, share one.
LANGUAGES = ("de", "en", "es", "fr")
#: Each rule's value and the cutoffs tried.
RULES = {
    "symbols_per_word": (lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)), (0.02, 0.05, 0.1, 0.2, 0.5)),
    "capital_share": (lambda m: m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)), (0.1, 0.2, 0.3, 0.5)),
    "repeated_share": (lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)), (0.05, 0.1, 0.2)),
    "repeated_lines": (lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), (0.1, 0.2, 0.3, 0.5)),
    "word_length": (lambda m: m["word_chars"] / F.greatest(m["n_words"], F.lit(1)), (9.0, 12.0, 20.0, 50.0)),
}


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the struct ``measured`` in place of any column of that name."""
    own = [F.col(f"`{c}`") for c in docs.columns if c != "measured"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    filled = lambda line: F.translate(line, WHITE_SPACE, "") != ""
    # One step per projection: each array is made once and read by the next step.
    steps = docs.select(*own, F.array_remove(F.split(spaces, " "), "").alias("_words"),
                        F.filter(F.split(text, "\n"), filled).alias("_lines"))
    kept = lambda df, *drop: [F.col(f"`{c}`") for c in df.columns if c not in drop]
    n = F.size("_words")
    window = lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    steps = steps.select(*kept(steps), F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), window))
                         .otherwise(F.array().cast("array<bigint>")).alias("_hashes"))
    again = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = steps.select(*kept(steps, "_hashes"), F.when(again, placed).alias("_placed"))
    same = lambda x, k: ((F.get("_placed", k - 1)["h"] == x["h"]).eqNullSafe(F.lit(True))
                         | (F.get("_placed", k + 1)["h"] == x["h"]).eqNullSafe(F.lit(True)))
    starts = F.sort_array(F.transform(F.filter("_placed", same), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total"), at.alias("last")))
    # A one-row generator: filters on the result stay behind it, instead of repeating all this.
    return steps.select(*own, F.explode(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered["total"], F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        _count(text, CAPITALS).alias("n_capitals"),
    ))).alias("measured"))


def base_failed(measured: Column) -> Column:
    """Whether a fixed rule rejects the document."""
    return (measured["n_words"] < MIN_WORDS) | (100 * measured["n_repeat_words"] > MAX_REPEATED * measured["n_words"])


def stratum(language: Column) -> Column:
    return F.when(language.isin(*LANGUAGES), language).otherwise("other")


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """P(at most ``k`` of ``n``) when each happens with probability ``share``, summed in logarithms."""
    odds = F.ln(F.lit(share / (1 - share)))
    first = n * F.ln(F.lit(1 - share))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.ln((n - i + 1) / i) + odds
        top = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"),
                        (top + F.ln(F.exp(acc["total"] - top) + F.exp(term - top))).alias("total"))

    return F.exp(F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
                             F.struct(first.alias("term"), first.alias("total")), add)["total"])


def choose_cutoffs(good: DataFrame, language_col: str = "lang", allowed: float = FALSE_REJECTIONS,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with the strictest proven cutoff of each rule, null where none is proven.

    ``good`` holds measured documents labelled good; there are at most ``len(LANGUAGES) + 1`` strata.
    """
    tried = sum(len(cutoffs) for _, cutoffs in RULES.values()) * (len(LANGUAGES) + 1)
    share = allowed / len(RULES)
    rejected = {(rule, cutoff): f"r{i}_{j}" for i, (rule, (_, cutoffs)) in enumerate(RULES.items())
                for j, cutoff in enumerate(cutoffs)}
    counts = good.groupBy(stratum(F.col(language_col)).alias("stratum")).agg(
        F.count("*").alias("n"),
        *[F.count_if(RULES[rule][0](F.col("measured")) > cutoff).alias(name) for (rule, cutoff), name in rejected.items()])
    proven = lambda name: F.when(F.col(name) < share * F.col("n"),
                                 binomial_tail(F.col("n"), F.col(name), share) <= confidence / tried)
    return counts.select("stratum", *[
        F.coalesce(*[F.when(proven(rejected[rule, cutoff]), F.lit(cutoff)) for cutoff in sorted(cutoffs)]).alias(rule)
        for rule, (_, cutoffs) in RULES.items()])


def judge(measured: DataFrame, cutoffs: DataFrame, language_col: str = "lang") -> DataFrame:
    """The measured documents with ``verdict``: a struct of ``base_failed``, ``kept`` and the ``failed`` rules."""
    columns = [F.col(f"`{c}`") for c in measured.columns if c != "verdict"]
    limits = F.broadcast(cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_limits")))
    values = {rule: value(F.col("measured")) for rule, (value, _) in RULES.items()}
    failed = F.array_compact(F.array(*[F.when(v > F.col("_limits")[rule], F.lit(rule)) for rule, v in values.items()]))
    base = base_failed(F.col("measured"))
    return measured.join(limits, stratum(F.col(language_col)) == F.col("_stratum"), "left").select(
        *columns, F.struct(base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"),
                           failed.alias("failed")).alias("verdict"))
