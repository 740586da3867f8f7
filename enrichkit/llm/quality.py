"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

A rule rejects a document when one of its measures exceeds a cutoff.  Documents
labelled as good decide how strict a cutoff may be: for every stratum, rule and
candidate cutoff an exact binomial test asks whether the share of good documents
that it would reject is below the allowed one.  The tests share one error
probability (Bonferroni's correction), so with that confidence every chosen cutoff
keeps its promise at once.  Where the labels prove nothing, nothing is rejected.

All steps are built-in expressions; a document's measures need no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import words_of

_BLANK_LINE = r"^[\x20\x09-\x0D]*$"
_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Reject when ``measure``, an SQL expression over the measures, exceeds a cutoff."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (0.01, 0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3, 0.5)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.7)),
    Rule("long_words", "word_chars / n_words", (5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0, 15.0)),
    Rule("short_words", "-word_chars / n_words", (-6.0, -5.5, -5.0, -4.5, -4.0, -3.5, -3.0, -2.5, -2.0, -1.5)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.12, 0.15, 0.18)),
)

#: Most good documents of a stratum that all rules together may reject, as a share.
FALSE_REJECTION = 0.02
#: Probability that any cutoff breaks its promise.
ERROR = 0.05


def measure(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Measures of each whole text, beside ``doc_id`` and the columns in ``keep``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in five-word windows that occur twice or more).  A NULL
    text has no words, and repeated rows are measured each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, text.alias("_text"))
    rows = rows.withColumns({
        "_words": words_of(F.col("_text")),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: ~line.rlike(_BLANK_LINE)),
    })

    def window(_: Column, at: Column) -> Column:
        return F.xxhash64(*(F.get("_words", at + i) for i in range(_WINDOW)))

    windows = F.when(F.size("_words") >= _WINDOW, F.slice(F.transform("_words", window), F.lit(1), F.size("_words") - (_WINDOW - 1)))
    rows = rows.withColumn("_windows", windows)
    # Most texts repeat no window; only the others sort theirs to find which.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(
        repeats, F.sort_array(F.transform("_windows", lambda w, at: F.struct(w.alias("window"), at.alias("at"))))
    ))
    same = lambda w, at: (w["window"] == F.get("_sorted", at - 1)["window"]) | (w["window"] == F.get("_sorted", at + 1)["window"])
    rows = rows.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", same), lambda w: w["at"])))
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(_WINDOW))))
    long = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)),
    }
    return rows.select("doc_id", *keep, *(value.cast("long").alias(name) for name, value in long.items()))


def fails_basics() -> Column:
    """Too few words, or too many of them in repeated windows, whatever the labels say."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _tail(n: str, k: str, share: float) -> Column:
    """Log-probability of at most ``k`` rejections among ``n`` when each has probability ``share``."""
    first = f"{n} * {math.log1p(-share)!r}D"
    term = f"(acc.term + ln(({n} - i + 1) / i) + {math.log(share) - math.log1p(-share)!r}D)"
    total = f"greatest(acc.total, {term}) + log1p(exp(-abs(acc.total - {term})))"
    return F.expr(
        f"aggregate(if({k} > 0, sequence(1L, {k}), array()), named_struct('term', {first}, 'total', {first}),"
        f" (acc, i) -> named_struct('term', {term}, 'total', {total}), acc -> acc.total)"
    )


def choose_cutoffs(good: DataFrame, stratum: str, *, strata: int, rules: tuple[Rule, ...] = RULES,
                   false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The strictest safe cutoff of each rule for each stratum.

    ``good`` holds the measures of documents labelled as good and ``strata`` bounds
    how many strata are tested.  Returns a row per stratum with a column per rule,
    NULL where no cutoff is proven safe.
    """
    share = false_rejection / len(rules)
    tests = strata * sum(len(rule.cutoffs) for rule in rules)
    counts = good.where("n_words > 0").groupBy(stratum).agg(
        F.count("*").alias("n"),
        *(F.sum(F.expr(f"int({rule.measure} > {c!r}D)")).alias(f"{rule.name}_{i}") for rule in rules for i, c in enumerate(rule.cutoffs)),
    )
    cases = F.array(*(
        F.struct(F.lit(rule.name).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{rule.name}_{i}").alias("k"))
        for rule in rules for i, c in enumerate(rule.cutoffs)
    ))
    tested = counts.select(stratum, "n", F.explode(cases).alias("case")).select(stratum, "n", "case.*")
    # The exact sum is only formed where it can be small.
    safe = tested.where(F.col("k") < F.col("n") * share).where(_tail("n", "k", share) <= math.log(error / tests))
    return safe.groupBy(stratum).agg(*(F.min(F.when(F.col("rule") == r.name, F.col("cutoff"))).alias(r.name) for r in rules))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, *, stratum: str, rules: tuple[Rule, ...] = RULES,
                 false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The cutoffs of each stratum that the labels (``doc_id``, ``quality``, 1: good) prove safe.

    A label without a document or without a value has no effect, and neither has a repeated label.
    """
    marked = labels.where("quality = 1").select("doc_id").distinct()
    good = measures.withColumn("_stratum", _stratum(stratum)).join(marked, "doc_id", "left_semi")
    strata = max(1, good.select("_stratum").distinct().count())
    cutoffs = choose_cutoffs(good, "_stratum", strata=strata, rules=rules, false_rejection=false_rejection, error=error)
    return cutoffs.select("_stratum", F.struct(*(r.name for r in rules)).alias("_cutoffs"))


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def apply_cutoffs(measures: DataFrame, cutoffs: DataFrame, *, stratum: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (names of rules) and ``kept`` to measured documents."""
    exceeded = F.array_compact(F.array(*(
        F.when(F.col("n_words") > 0, F.when(F.expr(r.measure) > F.col(f"_cutoffs.{r.name}"), F.lit(r.name))) for r in rules
    )))
    judged = measures.withColumn("_stratum", _stratum(stratum)).join(cutoffs, "_stratum", "left")
    judged = judged.withColumns({"base_failed": fails_basics(), "rejected_by": exceeded})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("_stratum", "_cutoffs")


def judge(measures: DataFrame, labels: DataFrame, *, stratum: str, rules: tuple[Rule, ...] = RULES,
          false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Judge measured documents by the cutoffs that the labels prove safe.

    The measures are read several times, so they should be a stored table.  Documents
    without a stratum form one of their own.
    """
    cutoffs = safe_cutoffs(measures, labels, stratum=stratum, rules=rules, false_rejection=false_rejection, error=error)
    return apply_cutoffs(measures, cutoffs, stratum=stratum, rules=rules)
