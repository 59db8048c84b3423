"""Temperature mixing: upweight small sources and sample a token budget according to those weights.

A source's weight is its share of the tokens raised to an exponent between 0 (uniform) and 1 (proportional),
then normalised. Its documents are hash-partitioned into blocks, each epoch reads the blocks in a new order, and
sampling stops when the source's budget is reached. Executors run built-in functions only, and neither the sources
nor the documents of one source are ever collected to the driver or a single partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from loanreach.llm.frames import with_running_sums
from loanreach.llm.texts import WORD
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint that this many bisection steps could need.
BISECTIONS_PER_PASS = 7
BISECTION_PASSES = 3

# Running sums over a source's ordered blocks are computed in 2 ** RANGE_BUCKET_BITS independent range buckets.
RANGE_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for temperature mixing.

    The mix contains ``budget_share`` times the corpus token count. It uses the highest exponent at which the
    entropy of the weights, relative to uniform weights, reaches ``target_entropy``. If a source would then be
    read more than ``max_epochs`` times, it uses the lowest exponent that satisfies that limit instead.
    """

    budget_share: float = 1.5
    target_entropy: float = 0.97
    max_epochs: float = 4.0
    block_docs: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.budget_share <= self.max_epochs
            and 0 <= self.target_entropy <= 1
            and self.block_docs > 0
        ):
            raise ValueError(f"No mix can follow {self}")


def choose_exponent(sources: DataFrame, config: MixConfig) -> float:
    """Find the exponent for ``config`` by bisection, given each source's positive ``source_tokens``.

    Lowering the exponent raises both the entropy and the epoch count of the smallest source, so the search finds
    the point at which the first of the two reaches its threshold.
    """
    low, high, low_exceeds_limit = 0.0, 1.0, False
    for _ in range(BISECTION_PASSES):
        n_steps = 2**BISECTIONS_PER_PASS
        metrics = _evaluate_exponents(sources, low, (high - low) / n_steps, n_steps)
        if not metrics or metrics[high][0] >= config.target_entropy:
            return high
        for _ in range(BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            entropy, upsampling_factor = metrics[mid]
            exceeds_max_epochs = (
                upsampling_factor * config.budget_share > config.max_epochs
            )
            if entropy >= config.target_entropy or exceeds_max_epochs:
                low, low_exceeds_limit = mid, exceeds_max_epochs
            else:
                high = mid
    return high if low_exceeds_limit else low


def _evaluate_exponents(
    sources: DataFrame, start: float, step: float, n_steps: int
) -> dict[float, tuple[float, float]]:
    """Map evenly spaced exponents to the normalised entropy and the smallest source's weight-to-token-share ratio."""
    exponents = transform(
        sequence(lit(0), lit(n_steps)), lambda index: start + index * step
    )
    tokens = col("source_tokens")
    mass = F.pow(tokens, "exponent")
    by_exponent = sources.select(tokens, explode(exponents).alias("exponent")).groupBy(
        "exponent"
    )
    rows = by_exponent.agg(
        F.sum(mass), F.sum(mass * log(mass)), count("*"), F.min(tokens), F.sum(tokens)
    ).collect()
    return {
        exponent: (
            (
                (math.log(total_mass) - weighted_log_sum / total_mass)
                / math.log(n_sources)
                if n_sources > 1
                else 1.0
            ),
            min_tokens**exponent / total_mass * n_tokens / min_tokens,
        )
        for exponent, total_mass, weighted_log_sum, n_sources, min_tokens, n_tokens in rows
    }


def compute_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns, computed from each source's ``source_tokens``."""
    exponent = choose_exponent(sources, config)
    mass = F.pow("source_tokens", lit(exponent))
    # Decimal sums are order-independent, which keeps the budgets deterministic across runs.
    total_mass, n_tokens = sources.agg(
        F.sum(mass.cast("decimal(30,10)")), F.sum("source_tokens")
    ).first()
    weight = mass / float(total_mass or 1)
    budget = F.round(weight * (config.budget_share * (n_tokens or 0))).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _assign_blocks(
    docs: DataFrame, columns: Sequence[str], tokens: Column, config: MixConfig
) -> DataFrame:
    # Wrap the join key in a struct so that null sources also match.
    source_key = struct("source").alias("origin")
    block_counts = docs.groupBy(source_key).agg(
        ceil(count("*") / config.block_docs).alias("n_blocks")
    )
    hashed_docs = docs.select(
        source_key,
        struct(*columns).alias("document"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    with_block_counts = join_lookup(
        hashed_docs, materialize(block_counts), "origin", "inner"
    )
    return with_block_counts.withColumn("block", pmod("draw", "n_blocks")).drop(
        "n_blocks"
    )


def _permute_blocks(blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Permute the blocks per epoch and return those within the source's budget, with their starting token offsets."""
    epochs = sequence(
        lit(0), floor((col("budget") - 1) / col("source_tokens")).cast("int")
    )
    budgeted_blocks = join_lookup(
        blocks, budgets.where(col("budget") > 0), "origin", "inner"
    )
    block_epochs = budgeted_blocks.withColumn("epoch", explode(epochs))
    sort_key = xxhash64(lit(seed), "origin", "epoch", "block")
    range_bucket = shiftright(sort_key, 64 - RANGE_BUCKET_BITS)
    sum_cols = {"through": col("block_tokens")}
    running_sums = with_running_sums(
        block_epochs,
        ["origin", "epoch"],
        range_bucket,
        [sort_key, col("block")],
        sum_cols,
    )
    start_offset = (
        col("epoch") * col("source_tokens") + col("through") - col("block_tokens")
    )
    schedule = running_sums.select(
        "origin",
        "block",
        "epoch",
        start_offset.alias("before"),
        "exponent",
        "weight",
        "budget",
    )
    return schedule.where(col("before") < col("budget"))


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Sample documents by source weight, returning one row per occurrence of a document in the mix.

    The columns are ``document`` (a struct of the input's ``columns``), ``n_tokens``, ``epoch`` (from 0), ``block``,
    ``token_offset`` within its source's stream, ``progress``, and the source's ``weight``, ``budget`` and
    ``exponent``. ``progress`` runs from 0 to 1 in every source, so sorting by it interleaves them by weight.

    ``tokens`` is a document's length, by default its word count. Documents are never truncated: one is included if
    its midpoint falls within the budget, so a source deviates from its budget by at most half a document. Rows
    without tokens, such as null or empty texts, are dropped. Null sources and ids are treated as ordinary values.
    Duplicate rows each count and are read consecutively. Empty input gives empty output.
    """
    token_count = regexp_count("text", lit(WORD)) if tokens is None else tokens
    assigned_docs = _assign_blocks(docs, columns, token_count, config)
    block_totals = assigned_docs.groupBy("origin", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks = materialize(block_totals.where(col("block_tokens") > 0))
    sources = materialize(
        blocks.groupBy("origin").agg(F.sum("block_tokens").alias("source_tokens"))
    )
    schedule = _permute_blocks(
        blocks, compute_source_budgets(sources, config), config.seed
    )

    block_window = (
        Window.partitionBy("origin", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = assigned_docs.withColumn(
        "within", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )
    samples = with_offsets.join(schedule, ["origin", "block"]).withColumn(
        "token_offset", col("before") + col("within")
    )
    progress = (col("token_offset") + col("n_tokens") / 2) / col("budget")
    position_cols = ["epoch", "block", "token_offset", progress.alias("progress")]
    in_budget = samples.where((col("n_tokens") > 0) & (progress <= 1))
    return in_budget.select(
        "document", "n_tokens", *position_cols, "weight", "budget", "exponent"
    )
