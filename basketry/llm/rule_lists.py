"""Quality rules: fixed base rules, then a decision list learned from labels.

``text_statistics`` measures every whole text with built-in functions.  The
decision list is learned by sequential covering: a rule starts empty and grows
by the threshold that best separates rejected from accepted documents, is then
pruned of conditions that do not help on rows held back from growing, and the
documents it covers are set aside before the next rule is grown.  Each step
looks only at counts by statistic, bin and label, summed by Spark, so what
reaches the driver does not grow with the corpus.  The result is one ordered
``CASE WHEN`` expression.

Defined cases: a null or empty text has no words and fails the base rules;
labels that are null or belong to no document are ignored; without labels of
both kinds the list is empty and accepts everything; documents labelled more
than once count once for each label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import WORD_PATTERN, fold, read_table

SYMBOLS = r"[#*$%&|<>]"

# Shares that rules may test, each between 0 and 1 or a small ratio.
RATIOS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def sorted_windows(words: Column) -> Column:
    """The three-word windows of a text as (hash, position), sorted, so equal windows stand side by side."""
    n = F.size(words)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.zip_with(F.slice(hashes, 1, n - 2), F.slice(hashes, 2, n - 2), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(hashes, 3, n - 2), lambda p, c: F.xxhash64(p, c))
    return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text of ``docs`` (doc_id, text).

    Columns: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_lines`` with a word and ``n_dup_lines`` of them equal to an earlier
    one; ``n_repeat_words``; ``n_upper`` upper-case letters; ``n_marks``
    exclamation and question marks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: line.rlike(WORD_PATTERN)
    parts = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), has_word).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
    )
    n = F.size("words")
    measured = parts.select(
        "doc_id", "n_symbols", "n_upper", "n_marks",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= 4, sorted_windows(F.col("words"))).alias("placed"),
    )
    # equal neighbours give the positions of all words under repeated windows
    m = F.size("placed")
    twins = F.zip_with(
        F.slice("placed", 1, m - 1), F.slice("placed", 2, m - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2)),
    )
    return measured.withColumn(
        "n_repeat_words",
        F.coalesce(F.size(F.array_distinct(F.flatten(F.array_compact(twins)))).cast("long"), F.lit(0)),
    ).withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0))).drop("placed")


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def list_expression(rules: list[Rule], accept: str = "accept") -> Column:
    """The number of the first rule that covers a row, counted from 1, as text, else ``accept``."""
    out = None
    for k, rule in enumerate(rules, 1):
        out = (F if out is None else out).when(covers(rule), F.lit(f"reject:{k}"))
    return F.lit(accept) if out is None else out.otherwise(F.lit(accept))


def _counts(rows: DataFrame, rule: Rule, cuts: dict[str, list[float]]) -> dict[tuple[str, bool, float], tuple[int, int]]:
    """For every further threshold: rejected and accepted rows that the rule would then cover."""
    binned = [
        F.struct(
            F.lit(name).alias("ratio"),
            sum((F.when(F.expr(RATIOS[name]) > c, 1).otherwise(0) for c in values), F.lit(0)).alias("bin"),
        )
        for name, values in cuts.items() if values
    ]
    sums = (
        rows.where(covers(rule))
        .select("bad", F.explode(F.array(*binned)).alias("b"))
        .groupBy("b.ratio", "b.bin")
        .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
        .collect()
    )
    found = {}
    for name, values in cuts.items():
        own = [r for r in sums if r["ratio"] == name]
        for k, cut in enumerate(values):
            for above in (True, False):
                side = [r for r in own if (r["bin"] > k) == above]
                found[name, above, cut] = (sum(r["bad"] for r in side), sum(r["good"] for r in side))
    return found


def _tally(rows: DataFrame, rule: Rule) -> tuple[int, int]:
    r = rows.where(covers(rule)).agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).first()
    return r["bad"] or 0, r["good"] or 0


def learn_decision_list(
    labelled: DataFrame,
    max_rules: int = 6,
    max_conditions: int = 3,
    bins: int = 24,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[Rule]:
    """Rules that reject, in order, from ``labelled``: statistics and ``bad`` (0 or 1).

    A rule is kept if it covers ``min_covered`` rejected rows and
    ``min_precision`` of what it covers is rejected, both on the rows used for
    growing and, for precision, on those held back for pruning.
    """
    rows = labelled.withColumn("held_back", fold(F.col("doc_id"), 3) == 0).persist(StorageLevel.MEMORY_AND_DISK)
    steps = [k / bins for k in range(1, bins)]
    names = list(RATIOS)
    quantiles = rows.where("bad = 1").select(*[F.expr(RATIOS[n]).alias(n) for n in names]).approxQuantile(names, steps, 0.005)
    others = rows.where("bad = 0").select(*[F.expr(RATIOS[n]).alias(n) for n in names]).approxQuantile(names, [0.5, 0.9, 0.99, 1.0], 0.002)
    cuts = {n: sorted({*q, *o}) for n, q, o in zip(names, quantiles, others)}
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        grow, prune = left.where(~F.col("held_back")), left.where(F.col("held_back"))
        rule: Rule = ()
        bad, good = _tally(grow, rule)
        while good and len(rule) < max_conditions:
            before = bad / (bad + good) if bad + good else 0.0
            gain = lambda c: c[0] * ((c[0] + 0.5) / (c[0] + c[1] + 1) - before)
            best, (b, g) = max(_counts(grow, rule, cuts).items(), key=lambda x: (gain(x[1]), x[0]), default=(None, (0, 0)))
            if best is None or b < min_covered or gain((b, g)) <= 0:
                break
            rule, bad, good = (*rule, Condition(*best)), b, g
        if not rule or bad < min_covered or bad < min_precision * (bad + good):
            break
        worth = lambda t: (t[0] - t[1]) / max(1, t[0] + t[1])
        held = _tally(prune, rule)
        while len(rule) > 1:
            shorter = _tally(prune, rule[:-1])
            if worth(shorter) < worth(held):
                break
            rule, held = rule[:-1], shorter
        if held[1] > (1 - min_precision) * max(1, sum(held)):
            break
        rules.append(rule)
        left = left.where(~covers(rule))
    rows.unpersist()
    return rules


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` (doc_id, quality) teaches the list: quality 0 means rejected.
    Columns: doc_id, the statistics, ``base_failed``, ``kept`` and ``verdict``
    (``base``, ``accept``, or the number of the rule that rejects).
    """
    measured = text_statistics(docs).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = (
        measured.join(labels.where("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id")
        .where(~base_failed())
    )
    verdict = list_expression(learn_decision_list(labelled))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (verdict == "accept")).alias("kept"),
        F.when(base_failed(), "base").otherwise(verdict).alias("verdict"),
    )


def corpus_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base rules and the list learned from all labels."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
