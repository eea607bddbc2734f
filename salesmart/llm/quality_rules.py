"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate.

Each rule measures one defect. Its candidate cutoffs run in steps from lenient to strict, and all
rules use the same step (the ``rung`` column). Labelled documents determine which steps each stratum
may use: a step is certified if an exact binomial test shows that it rejects few enough good
documents. The steps are tested in a fixed sequence, with a Bonferroni correction across strata, so
the guarantee holds simultaneously for all certified steps of all strata. This is the procedure of
Angelopoulos et al., "Learn then Test".

Only Spark's built-in functions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.support.documents import (
    IDENTITY_COLUMNS,
    WORD_PATTERN,
    annotate,
    positions,
    select_texts,
)
from salesmart.llm.support.staging import staging_conf
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NUM_CUTOFF_STEPS = 100

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """Rejects a document in which ``count`` divided by ``per`` exceeds the cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the cutoff at a step from 0 (lenient) to ``NUM_CUTOFF_STEPS`` (strict)."""
        return self.lenient + (self.strict - self.lenient) * step / NUM_CUTOFF_STEPS

    def fails(self, step: Column) -> Column:
        """Return whether a document fails the rule at a step; false if the step is null."""
        return F.coalesce(
            F.try_divide(self.count, self.per) > self.cutoff(step), F.lit(False)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.2),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=8.0),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.1),
    Rule("non_letters", "n_non_letters", "word_chars", lenient=0.8, strict=0.2),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Check documents against the fixed base rules, then ``rules`` calibrated on ``labels``.

    Adds the ``BASE_MEASURES`` and ``base_failed`` (see ``measure_documents``); ``failed_rules``,
    the calibrated rules that a document fails; and ``kept``, true if it passes all base and
    calibrated rules. See ``calibrate`` for the guarantee.

    A null or empty text has no words and fails the base rules. A null ``stratum`` is treated as its
    own stratum. A stratum with too few labels for any guarantee uses only the base rules.
    """
    with staging_conf(docs.sparkSession):
        measures = materialize(measure_documents(docs, stratum), "quality_measures")
        cutoffs = calibrate(measures, labels, rules, max_false_rejection, error_level)
        stratum_steps = materialize(
            cutoffs.select("stratum", "rung"), "quality_cutoffs"
        )
    rule_failures = [F.when(rule.fails(F.col("rung")), rule.name) for rule in rules]
    results = join_lookup(
        measures.distinct(), stratum_steps, "stratum", match_nulls=True
    ).withColumn("failed_rules", F.array_compact(F.array(*rule_failures)))
    return annotate(
        docs,
        results,
        {"stratum": stratum},
        **{name: F.col(name) for name in (*BASE_MEASURES, "base_failed")},
        kept=~F.col("base_failed") & (F.size("failed_rules") == 0),
        failed_rules=F.col("failed_rules"),
    )


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the quality rules, one row per document.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` flags texts with fewer
    than ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` percent repeated words.
    """

    def count_chars(exclude: str) -> Column:
        return F.length(F.regexp_replace("text", f"{exclude}+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(exclude="[^#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": count_chars(exclude=r"\P{Lu}"),
        "n_non_letters": count_chars(exclude=r"[\p{L}\s\p{M}]"),
    }
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        select_texts(docs, F.col(stratum).alias("stratum"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _sorted_trigrams(F.col("words")))
        .select(
            *IDENTITY_COLUMNS,
            "stratum",
            *(counts[name].cast("long").alias(name) for name in counts),
        )
        .withColumn("base_failed", too_short | too_repetitive)
    )


def calibrate(
    measures: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Choose each stratum's cutoffs from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``1 - error_level``, the rejection rate among good documents that pass the base
    rules is at most ``max_false_rejection`` in every stratum. This assumes the labels were sampled
    at random and held out from the design of the rules. The certified step that misclassifies the
    fewest labelled documents is chosen, with ties going to the most lenient.

    Returns one row per stratum that has a certified step, with its ``rung``, ``p_value``, counts and
    ``cutoffs``. Null labels are ignored, and a document with conflicting labels counts as bad.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    labelled_df = join_lookup(
        measures.filter(~F.col("base_failed")), doc_labels, "doc_id", how="inner"
    )
    is_good, step = F.col("good"), F.col("rung")
    is_rejected = F.array_contains(F.array(*(rule.fails(step) for rule in rules)), True)
    step_counts = (
        labelled_df.distinct()
        .withColumn("rung", F.explode(F.sequence(F.lit(0), F.lit(NUM_CUTOFF_STEPS))))
        .groupBy("stratum", "rung")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    step_counts = materialize(step_counts, "quality_ladder")
    num_strata = max(step_counts.filter(step == 0).count(), 1)
    # Rejections never decrease as the step increases, so the passing steps form a contiguous range
    # from 0. This is equivalent to stopping the tests at the first failure.
    p_value = binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection)
    net_errors = F.col("good_rejected") - F.col("bad_rejected")
    ranking_window = Window.partitionBy("stratum").orderBy(net_errors, "rung")
    return (
        step_counts.withColumn("p_value", p_value)
        .filter(F.col("p_value") <= error_level / num_strata)
        .withColumn("choice", F.row_number().over(ranking_window))
        .filter(F.col("choice") == 1)
        .drop("choice")
        .withColumn(
            "cutoffs", F.struct(*(rule.cutoff(step).alias(rule.name) for rule in rules))
        )
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF, computed with the regularized incomplete beta function.

    Spark SQL has no built-in for this, so it calls Apache Commons Math, which ships with Spark.
    """
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.lit(1.0 - probability),
        (trials - successes).cast("double"),
        (successes + 1).cast("double"),
    )
    return F.when(successes < trials, beta.cast("double")).otherwise(1.0)


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram's hash and start position, sorted so duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        key = F.xxhash64(
            F.get(words, start - 1), F.get(words, start), F.get(words, start + 1)
        )
        return F.struct(key.alias("key"), start.alias("start"))

    return F.sort_array(F.transform(positions(F.size(words) - 2), build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_trigram = F.get(trigrams, index - 1)
        next_trigram = F.get(trigrams, index + 1)
        return (trigram.key == prev_trigram.key) | (trigram.key == next_trigram.key)

    duplicates = F.filter(trigrams, is_duplicate)
    word_positions = F.flatten(
        F.transform(duplicates, lambda x: F.sequence(x.start, x.start + 2))
    )
    return F.zeroifnull(F.array_size(F.array_distinct(word_positions)))
