"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each rule compares one figure of a document with a cutoff. Cutoffs are chosen
per stratum (a language, say) on labelled documents: a cutoff is admissible
only if an exact binomial test shows, after correcting for every cutoff, rule
and stratum tried, that the share of good documents it rejects stays under the
rule's part of the allowed risk. Among admissible cutoffs the one that best
separates bad from good documents is used; a stratum with too few labels to
prove anything gets no rule. All work on documents is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_work_dir

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: The largest share of good documents that all rules together may reject, and the chance of being wrong.
RISK = 0.05
DELTA = 0.05
#: Cutoffs tried by each rule: multiples of 1/20 of the figure's scale.
STEPS = 20

#: Figures that rules look at, each between 0 and 1 for ordinary text; more is worse.
RULES = {
    "symbol_share": "least(n_symbols / greatest(n_words, 1), 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}


def _without(text: str, characters: str) -> str:
    return f"char_length(translate({text}, '{characters}', ''))"


def text_figures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Adds the counts that rules use: columns ``keep``, then n_words to n_capitals.

    A null text has no words. Words are runs of anything but ASCII white space.
    ``n_repeat_words`` counts the words inside any window of three words that
    occurs twice or more in the text; ``n_dup_lines`` the lines with a word
    that equal an earlier line.
    """
    base = docs.select(*keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    split = base.select(
        *keep,
        "_text",
        F.array_remove(F.split("_text", WHITE), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.trim(F.translate(line, "\t\r\x0b\f", "")) != "").alias("_lines"),
    )
    counted = split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.expr(f"char_length(_text) - {_without('_text', SYMBOLS)}").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.expr(f"char_length(_text) - {_without('_text', UPPER)}").cast("long").alias("n_capitals"),
        F.expr(
            "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),"
            " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ).alias("_windows"),
    )
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals"]
    ordered = counted.select(
        *keep,
        *figures,
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), array(),"
            " sort_array(transform(_windows, (w, i) -> struct(w, i))))"
        ).alias("_sorted"),
    )
    repeated = ordered.select(
        *keep,
        *figures,
        F.expr(
            "sort_array(transform(filter(_sorted, (x, k) -> x.w <=> get(_sorted, k - 1).w"
            " or x.w <=> get(_sorted, k + 1).w), x -> x.i))"
        ).alias("_at"),
    )
    covered = (
        "aggregate(transform(_at, (p, k) -> least(3, coalesce(get(_at, k + 1), p + 3) - p)), 0L, (a, n) -> a + n)"
    )
    # Through a generator, so that a later filter on the figures runs after them instead of repeating their work.
    row = F.struct(*figures, F.expr(covered).alias("n_repeat_words"))
    return repeated.select(*keep, F.inline(F.array(row)))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of chance p, summed exactly term by term."""
    if k >= n:
        return 1.0
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def choose_cutoffs(histogram: list[tuple], risk: float = RISK, delta: float = DELTA) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule from rows (stratum, rule, step, good, bad).

    ``step`` s counts documents whose figure lies in [s, s + 1) / STEPS; a
    document is rejected where its figure reaches the cutoff. Rules without an
    admissible cutoff that rejects more bad than good documents are left out.
    """
    cells: dict[tuple, list] = defaultdict(lambda: [(0, 0)] * (STEPS + 1))
    for stratum, rule, step, good, bad in histogram:
        cells[stratum, rule][step] = (good, bad)
    tests = max(1, len({s for s, _ in cells})) * len(RULES) * STEPS
    chosen: dict[str, dict[str, float]] = defaultdict(dict)
    for (stratum, rule), steps in sorted(cells.items(), key=lambda c: (str(c[0][0]), c[0][1])):
        goods, bads = (sum(s[i] for s in steps) for i in (0, 1))
        best = 0.0
        for cut in range(STEPS, 0, -1):
            good, bad = (sum(s[i] for s in steps[cut:]) for i in (0, 1))
            allowed = risk / len(RULES)
            if not goods or good > allowed * goods or binomial_tail(good, goods, allowed) > delta / tests:
                break
            gain = bad / max(bads, 1) - good / goods
            if gain > best:
                best, chosen[stratum][rule] = gain, cut / STEPS
    return dict(chosen)


def label_histogram(figures: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Labelled documents by stratum, rule and step of the rule's figure.

    Strata with fewer good documents than any cutoff needs are dropped here, so
    the rows left are at most the labels over that number, times rules and steps.
    """
    needed = math.ceil(math.log(1 / DELTA) * len(RULES) / RISK)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    labelled = figures.join(known, "doc_id").where(~base_failed())
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.expr(e).cast("double").alias("value")) for r, e in RULES.items()])
    histogram = (
        labelled.select(F.col(stratum).alias("stratum"), "quality", F.inline(rules))
        .groupBy("stratum", "rule", F.floor(F.col("value") * STEPS + 1e-9).cast("int").alias("step"))
        .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad"))
    )
    enough = histogram.groupBy("stratum", "rule").agg(F.sum("good").alias("n")).where(F.col("n") >= needed)
    return histogram.join(enough.select("stratum").distinct(), "stratum", "left_semi")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", columns: list[str] | None = None) -> DataFrame:
    """Every document's figures, ``base_failed`` and ``kept``, with ``columns`` (by default its id) as ``document``.

    ``docs`` needs doc_id, text and the stratum column; ``labels`` doc_id and
    quality (above 0: good; repeated labels count once, as the lowest). Null
    strata and strata without provable cutoffs are judged by the base rules
    alone. Rows with a null or repeated id are judged like any other, texts of
    any length as a whole. Columns of any name are carried along unchanged.
    Empty tables give no rows.

    Figures are computed once and stored, so labels are joined to them and not
    to texts.
    """
    given = docs.select(
        F.struct(*(columns or ["doc_id"])).alias("document"), "doc_id", F.col(stratum).alias("stratum"), "text"
    )
    folder = new_work_dir(docs.sparkSession, "quality")
    text_figures(given, ["document", "doc_id", "stratum"]).write.parquet(folder)
    figures = docs.sparkSession.read.parquet(folder)
    histogram = label_histogram(figures.drop("document"), labels, "stratum")
    cutoffs = choose_cutoffs([tuple(r) for r in histogram.where("stratum is not null").collect()])
    rejected = F.lit(False)
    for value, rules in cutoffs.items():
        reached = F.lit(False)
        for rule, cutoff in rules.items():
            reached = reached | (F.expr(RULES[rule]) >= F.lit(cutoff))
        rejected = rejected | ((F.col("stratum") == F.lit(value)) & reached)
    failed = base_failed()
    kept = ~failed & ~F.coalesce(rejected, F.lit(False))
    return figures.select("*", failed.alias("base_failed"), kept.alias("kept")).drop("doc_id", "stratum")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether quality rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judge(docs, labels).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
