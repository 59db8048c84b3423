"""Multi-touch attribution, where a loan's touches are the contacts its borrower received in the lookback window.

Loans are never joined to their touches. Each contact adds window-open and window-close events to the person's
timeline, and each loan's metrics over the open attribution windows are computed as running aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanreach.functions.dates import MICROS_PER_DAY
from loanreach.functions.values import safe_divide, sum_money
from loanreach.operators.attribution import (
    ATTRIBUTION_DAYS,
    find_skewed_borrowers,
    attributable_loans,
    unattributable_loans,
)
from loanreach.operators.contacts import contact_sort_key, received_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import join_lookup
from loanreach.operators.timeline import Timeline, running_max, running_min, running_sum
from loanreach.sources.scratch import materialize

_STEP_WINDOW_OPEN = 1
_STEP_LOAN = 0
_STEP_WINDOW_CLOSE = -1

# Each person's channel sequence is stored in chunks of this many runs.
RUNS_PER_CHUNK = 1024

# A path is identified by its length and by polynomial hashes modulo the four largest primes below 2**31.
_HASH_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)
_HASH_BASE = 1_103_515_245


def _build_touch_timeline(
    loans: DataFrame, touches: DataFrame, lookback_days: int, hot_keys: DataFrame | None
) -> Timeline:
    """Build a timeline of loan, window-open and window-close events; the running sum of ``step`` counts open windows.

    Timestamps are doubled and loans offset by one, so a loan sorts just after window events with the same
    timestamp. Touches are exploded into open and close events only after the shuffle.
    """
    loan_events = attributable_loans(loans).select(
        "rut", "at", lit(_STEP_LOAN).alias("step"), "net_amount"
    )
    steps = _value_at_step(_STEP_LOAN, lit([_STEP_LOAN])).otherwise(
        lit([_STEP_WINDOW_OPEN, _STEP_WINDOW_CLOSE])
    )
    delay = _value_at_step(
        _STEP_WINDOW_CLOSE, lit(lookback_days * MICROS_PER_DAY)
    ).otherwise(0)
    scaled_time = (col("at") + delay) * 2 + (col("step") == _STEP_LOAN).cast("int")
    return (
        Timeline.of(union_by_name([touches, loan_events]), hot_keys)
        .gather()
        .derive(step=explode(steps))
        .derive(at=scaled_time)
    )


def _value_at_step(step: int, value: Column) -> Column:
    return when(col("step") == step, value)


def compute_multi_touch_attribution(
    loans: DataFrame, contacts: DataFrame, lookback_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute first-touch, last-touch and linear loan attribution per campaign and channel."""
    # The raw RUT and channel only break ties within a campaign and channel, so they don't affect attribution.
    sort_key = contact_sort_key().dropFields("gst_nom_rut", "gst_canal")
    touches = received_contacts(contacts).select("rut", "at", sort_key.alias("key"))
    is_attributed_loan = (col("step") == _STEP_LOAN) & (col("n_touches") > 0)

    def divide_by_touch_count(amount: Column) -> Column:
        # Use decimals to avoid floating-point error when subtracting running sums of these shares.
        return amount / when(is_attributed_loan, col("n_touches")).cast("decimal(12,0)")

    running_totals = {
        "n_loans": running_sum(is_attributed_loan.cast("int")),
        "shared_loans": running_sum(
            divide_by_touch_count(lit(1).cast("decimal(10,9)"))
        ),
        "shared_amount": running_sum(divide_by_touch_count(col("net_amount"))),
    }
    events = (
        _build_touch_timeline(
            loans, touches, lookback_days, find_skewed_borrowers(loans, contacts)
        )
        .after(
            first=running_min(_value_at_step(_STEP_WINDOW_CLOSE, struct("at", "key")))
        )
        .before(
            n_touches=running_sum("step"),
            last=running_min(
                _value_at_step(_STEP_WINDOW_OPEN, struct(-col("at"), "key"))
            ),
        )
        .before(**running_totals)
        .events
    )

    # A touch's credit is the running sum at window close minus the running sum at window open.
    def sum_credit(name: str) -> Column:
        return zeroifnull(
            F.sum(
                _value_at_step(_STEP_WINDOW_OPEN, -col(name)).when(
                    col("step") == _STEP_WINDOW_CLOSE, col(name)
                )
            )
        )

    credited_keys = when(is_attributed_loan, array("first.key", "last.key")).otherwise(
        array("key")
    )
    credits = events.select(
        "step", *running_totals, posexplode(credited_keys).alias("is_last", "owner")
    )
    totals = (
        credits.where(col("owner").isNotNull())
        .groupBy("owner.cmp_id", "owner.channel")
        .agg(
            count_if((col("step") == _STEP_LOAN) & (col("is_last") == 0)).alias(
                "first_loans"
            ),
            count_if(col("is_last") == 1).alias("last_loans"),
            *[sum_credit(name).cast("double").alias(name) for name in running_totals],
        )
    )
    return totals.where(col("n_loans") > 0).drop("n_loans")


def count_channel_paths(
    loans: DataFrame,
    contacts: DataFrame,
    lookback_days: int = ATTRIBUTION_DAYS,
    piece_size: int = RUNS_PER_CHUNK,
) -> DataFrame:
    """Count loans per channel path, such as ``SMS>MAIL``; the path is null for loans without touches.

    Consecutive touches on one channel collapse into a run, and a loan's path is a contiguous span of its
    borrower's runs. Prefix sums give each span a 124-bit rolling hash, so each distinct path string is built
    only once, regardless of how many loans and borrowers share it.
    """
    hot_keys = find_skewed_borrowers(loans, contacts)
    touches = materialize(_number_channel_runs(contacts, hot_keys))
    events = (
        _build_touch_timeline(
            loans,
            touches.select("rut", "at", "run", "sums_before", "sums_through"),
            lookback_days,
            hot_keys,
        )
        .after(
            first=running_min(
                _value_at_step(_STEP_WINDOW_CLOSE, struct("run", "sums_before"))
            )
        )
        .before(
            n_touches=running_sum("step"),
            last=running_max(
                _value_at_step(_STEP_WINDOW_OPEN, struct("run", "sums_through"))
            ),
        )
        .events
    )
    all_loans = union_by_name(
        [
            events.where(col("step") == _STEP_LOAN),
            unattributable_loans(loans).select("net_amount"),
        ]
    )
    first_run = col("first.run")
    last_run = col("last.run")
    has_touches = col("n_touches") > 0
    hashes = [
        pmod(col("last.sums_through")[i] - col("first.sums_before")[i], lit(prime))
        * _mod_pow(pow(_HASH_BASE, -1, prime), "first.run", prime)
        % prime
        for i, prime in enumerate(_HASH_PRIMES)
    ]
    span = struct("rut", first_run.alias("first_run"), last_run.alias("last_run"))
    spans = all_loans.groupBy(
        when(has_touches, struct(last_run - first_run, *hashes)).alias("path_id")
    ).agg(
        F.min(when(has_touches, span)).alias("stretch"),
        count("*").alias("n_loans"),
        F.sum("net_amount").alias("net_amount"),
        zeroifnull(F.sum("n_touches")).alias("n_touches"),
    )
    # Regroup by path: different sequences can produce the same string if a channel code contains the separator.
    return (
        _add_channel_paths(spans.drop("path_id"), touches, piece_size)
        .groupBy("path")
        .agg(
            F.sum("n_loans").alias("n_loans"),
            sum_money("net_amount").alias("net_amount"),
            safe_divide(F.sum("n_touches"), F.sum("n_loans")).alias("mean_touches"),
        )
    )


def _mod_pow(base: int, exponent: str, prime: int) -> Column:
    """Raise ``base`` to a 32-bit SQL expression modulo ``prime``, using one lookup table per hex digit."""
    product = "1L"
    for shift in range(0, 32, 4):
        powers = ", ".join(str(pow(base, digit << shift, prime)) for digit in range(16))
        product += (
            f" * get(array({powers}), shiftright({exponent}, {shift}) & 15) % {prime}"
        )
    return expr(product)


def _number_channel_runs(contacts: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Assign received contacts a zero-based same-channel ``run`` index; ``starts`` flags each run's first contact.

    ``sums_before`` and ``sums_through`` hold exclusive and inclusive prefix hashes of the person's runs, one per prime.
    """
    touches = received_contacts(contacts).select(
        "rut", "at", "channel", contact_sort_key().alias("key")
    )
    start_flag = col("starts").cast("int")
    hash_terms = {
        f"term_{p}": pmod(xxhash64("channel"), lit(p))
        * _mod_pow(_HASH_BASE, "run", p)
        % p
        for p in _HASH_PRIMES
    }
    events = (
        Timeline.of(touches, hot_keys, tie="key")
        .before(previous=running_max(struct("at", "key")))
        .derive(starts=~col("channel").eqNullSafe(col("previous.key.channel")))
        .before(earlier_runs=running_sum(start_flag))
        .derive(run=(zeroifnull("earlier_runs") + start_flag - 1).cast("int"))
        .derive(**hash_terms)
        .before(
            **{
                f"earlier_{term}": running_sum(start_flag * col(term))
                for term in hash_terms
            }
        )
        .events
    )

    def build_prefix_sums(current_weight: Column) -> Column:
        return array(
            [
                zeroifnull(f"earlier_{term}") + current_weight * col(term)
                for term in hash_terms
            ]
        )

    hashes = build_prefix_sums(start_flag - 1).alias("sums_before"), build_prefix_sums(
        start_flag
    ).alias("sums_through")
    return events.select("rut", "at", "channel", "run", "starts", *hashes)


def _add_channel_paths(
    spans: DataFrame, touches: DataFrame, piece_size: int
) -> DataFrame:
    """Add each span's ``path`` by slicing and concatenating the chunks it covers in the person's channel sequence."""

    def get_chunk_index(run_col: str) -> Column:
        return floor(col(run_col) / piece_size)

    def collect_sorted(order_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_col, value.alias("value"))))[
            "value"
        ]

    runs_by_chunk = touches.where("starts").groupBy(
        "rut", get_chunk_index("run").alias("piece")
    )
    chunks = runs_by_chunk.agg(collect_sorted("run", col("channel")).alias("channels"))
    chunk_indices = sequence(
        get_chunk_index("stretch.first_run"), get_chunk_index("stretch.last_run")
    )
    span_chunks = spans.select(
        "*", "stretch.rut", explode_outer(chunk_indices).alias("piece")
    )

    offset = col("piece") * piece_size
    start = greatest(col("stretch.first_run") - offset, lit(0)).cast("int")
    end = least(col("stretch.last_run") - offset + 1, lit(piece_size)).cast("int")
    segment = array_join(F.slice("channels", start + 1, end - start), ">")
    path = when(
        col("stretch").isNotNull(), array_join(collect_sorted("piece", segment), ">")
    )
    return (
        join_lookup(span_chunks, chunks, ["rut", "piece"])
        .groupBy(spans.columns)
        .agg(path.alias("path"))
    )
