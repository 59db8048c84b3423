"""Quality filtering by weak supervision (Ratner et al., "Data Programming", 2016).

Each rule is a labelling function that votes good or bad, or abstains. Rule accuracies are estimated without
labels from their agreement across the corpus. Documents are classified by their posterior probability of being
good, so a single false positive doesn't reject one. Executors run built-in functions only.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, struct, when

from loanreach.llm.frames import drop_rejected_texts
from loanreach.llm.text_measures import measure_texts
from loanreach.llm.training import sigmoid
from loanreach.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Caps the number of distinct vote patterns at 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 11

# Accuracy estimates shrink towards this prior, weighted as a fixed fraction of the votes. This keeps rules better
# than chance when the corpus has no bad documents to estimate from, and makes the fit independent of corpus size.
PRIOR_ACCURACY = 0.8
PRIOR_WEIGHT = 0.1


class Rule(NamedTuple):
    """SQL predicates over the ``measure_texts`` columns. The rule abstains if neither is true."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "letters": Rule(
        bad="n_non_letters > 0.2 * word_chars", good="n_non_letters < 0.08 * word_chars"
    ),
    "letterless_words": Rule(bad="n_letterless_words > 0.2 * n_words"),
    "word_length": Rule(bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    "capitals": Rule(bad="n_capitals > 0.3 * word_chars"),
    "exclamations": Rule(bad="n_exclamations > 0.2 * n_words"),
    "sentences": Rule(
        bad="n_words > 80 * (n_sentences + 1)",
        good="n_words BETWEEN 4 * n_sentences AND 25 * n_sentences",
    ),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": Rule(bad="n_repeat_words > 0.35 * n_words"),
}


class LabelModel(NamedTuple):
    """Estimated accuracy of each rule when it doesn't abstain.

    The class prior is uniform, as in the paper. The accuracy of a rule that only votes bad already reflects how
    rare bad documents are; counting that imbalance twice would drive the rule's weight to zero.
    """

    accuracies: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its struct of votes."""
        logit = sum(
            votes[name] * float(_log_odds(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-logit))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_label_model(votes_df: DataFrame, max_iter: int = 500) -> LabelModel:
    """Fit rule accuracies by expectation-maximisation, using ``votes`` pattern counts as sufficient statistics."""
    rule_names = votes_df.schema["votes"].dataType.names
    if len(rule_names) > MAX_RULES:
        raise ValueError(f"There may be at most {MAX_RULES} rules")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row.votes for row in patterns], np.int8).reshape(
        -1, len(rule_names)
    )
    counts = np.array([row["count"] for row in patterns], float)
    n_votes = counts @ (votes != 0)

    accuracies = np.full(len(rule_names), PRIOR_ACCURACY)
    for _ in range(max_iter):
        expected_good = counts * sigmoid(votes @ _log_odds(accuracies))
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        estimates = np.where(
            n_votes > 0, expected_correct / np.maximum(n_votes, 1), PRIOR_ACCURACY
        )
        previous = accuracies
        accuracies = np.maximum(
            estimates + PRIOR_WEIGHT * (PRIOR_ACCURACY - estimates), 0.5
        )
        if np.allclose(previous, accuracies, rtol=0, atol=1e-10):
            break
    return LabelModel(dict(zip(rule_names, accuracies.tolist(), strict=True)))


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``measure_texts`` columns plus ``base_failed``, ``kept``, ``probability`` and ``votes`` per row.

    Texts with fewer than 50 words, or over half their words in repeated n-grams, are flagged ``base_failed`` and
    always rejected. This includes null and empty texts, on which all rules abstain. Other texts are kept if their
    probability of being good is at least ``min_probability``. Null ids and duplicate rows get no special handling
    and contribute to the estimates. Empty input returns an empty DataFrame.
    """
    n_words = col("n_words")
    votes = struct(
        *(
            when(n_words > 0, rule.vote()).otherwise(0).alias(name)
            for name, rule in rules.items()
        )
    )
    metrics_df = materialize(measure_texts(docs))
    votes_df = metrics_df.withColumn("votes", votes)
    probability = fit_label_model(votes_df).posterior(col("votes"))
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("probability"),
        "votes",
    )


def drop_by_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Drop the rows rejected by ``apply_quality_rules``, preserving all input columns."""
    return drop_rejected_texts(
        docs, apply_quality_rules(docs, rules, min_probability).where(~col("kept"))
    )
