"""Per-account behavioural features from account legs.

Legs are moved once, to the task of their account, where all features come from their order by
amount, day, partner and channel. Accounts with a large share of all legs are taken apart from the
others. For them, each feature group is computed at its natural grain, so that no step needs all
their legs in one task:

* account grain: counts, sums, means, maxima, deviations and conditional counts, all
  decomposable, so partial aggregation collapses even a hub account before the shuffle;
* (account, partner): distinct counterparties, deduplicated before counting;
* (account, channel): distinct channels and the most frequent channel;
* (account, day): gaps between transfer days and the trailing 7/30/90-day activity,
  where a window per account spans at most one row per active day;
* (account, amount): the exact median behind the big-amount rule, found through value
  ranges, so that a hub's amounts are spread over tasks.

Two semantics are offered. ``bulk`` is the batch feature build. ``on_demand`` is the
per-account scoring form: legs come from ``account_legs(..., self_loop_once=True)``,
a total of no amounts is 0 instead of null, the in/out ratio divides by at least 1,
and the big-amount count is 0 when the deviation is undefined.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.ids import packed_id, unpacked_id
from riskledger.schemas import FEATURE_COLUMNS, RECENT_WINDOWS
from riskledger.session import checkpoint_root

BULK = "bulk"
ON_DEMAND = "on_demand"

# Night hours: 0 to 5 inclusive; 06:00 is day.
NIGHT_LAST_HOUR = 5
# An amount is big when it is at least median + BIG_AMOUNT_K × standard deviation.
BIG_AMOUNT_K = 3.0
# Currencies with their own share; everything else, null included, is "other".
TWD, USD = "TWD", "USD"


def _check(semantics: str) -> None:
    if semantics not in (BULK, ON_DEMAND):
        raise ValueError(f"semantics must be {BULK!r} or {ON_DEMAND!r}, not {semantics!r}")


# ---------------------------------------------------------------- account grain

def deviation(amount: Column) -> Column:
    """Sample deviation of a column in a group; exactly 0 when all its values are equal."""
    return F.when((F.count(amount) >= 2) & (F.min(amount) == F.max(amount)), F.lit(0.0)).otherwise(F.stddev_samp(amount))


def _account_aggregates() -> list[Column]:
    amt = F.col("amt_twd")
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(amt).alias("_amt_sum"),
        F.avg(amt).alias("avg_amt_twd"),
        F.max(amt).alias("max_amt_twd"),
        deviation(amt).alias("amt_twd_std"),
        F.sum("is_in").cast("long").alias("incoming_count"),
        F.sum("is_out").cast("long").alias("outgoing_count"),
        F.sum(F.when(F.col("is_in") == 1, amt)).alias("_in_sum"),
        F.sum(F.when(F.col("is_out") == 1, amt)).alias("_out_sum"),
        F.avg("hour").alias("hour_mean"),
        F.count_if(F.col("hour").between(0, NIGHT_LAST_HOUR)).alias("_night"),
        F.avg("self_flag").alias("self_txn_ratio"),
        F.count_if(F.col("currency_type") == TWD).alias("_twd"),
        F.count_if(F.col("currency_type") == USD).alias("_usd"),
    ]


def _account_finals(semantics: str) -> dict[str, Column]:
    n = F.col("txn_count")
    total = F.col("_amt_sum") if semantics == BULK else F.coalesce(F.col("_amt_sum"), F.lit(0.0))
    if semantics == BULK:
        ratio = F.try_divide(F.col("incoming_count").cast("double"), F.col("outgoing_count"))
    else:
        ratio = F.col("incoming_count") / F.greatest(F.col("outgoing_count"), F.lit(1))
    return {
        "txn_count": n,
        "total_amt_twd": total,
        "avg_amt_twd": F.col("avg_amt_twd"),
        "max_amt_twd": F.col("max_amt_twd"),
        "amt_twd_std": F.col("amt_twd_std"),
        "incoming_count": F.col("incoming_count"),
        "outgoing_count": F.col("outgoing_count"),
        "incoming_amt_twd_sum": F.coalesce(F.col("_in_sum"), F.lit(0.0)),
        "outgoing_amt_twd_sum": F.coalesce(F.col("_out_sum"), F.lit(0.0)),
        "incoming_outgoing_ratio": ratio.cast("double"),
        "hour_mean": F.col("hour_mean"),
        "night_ratio": F.col("_night") / n,
        "self_txn_ratio": F.col("self_txn_ratio"),
        "ratio_twd": F.col("_twd") / n,
        "ratio_usd": F.col("_usd") / n,
        "ratio_other": (n - F.col("_twd") - F.col("_usd")) / n,
    }


def account_grain_features(legs: DataFrame, names: list[str] | None = None, semantics: str = BULK) -> DataFrame:
    """Features computable by one decomposable aggregation per account.

    Returns ``acct`` and the requested names (default: all of them).
    """
    _check(semantics)
    finals = _account_finals(semantics)
    names = list(finals) if names is None else names
    agg = legs.groupBy("acct").agg(*_account_aggregates())
    return agg.select("acct", *[finals[n].alias(n) for n in names])


def amount_stats(legs: DataFrame, semantics: str = BULK) -> DataFrame:
    """txn_count, total, mean, maximum and sample deviation of amt_twd per account."""
    return account_grain_features(
        legs, ["txn_count", "total_amt_twd", "avg_amt_twd", "max_amt_twd", "amt_twd_std"], semantics
    )


def self_ratio(legs: DataFrame) -> DataFrame:
    """Share of legs flagged same-owner among legs with a clear Y/N flag."""
    return account_grain_features(legs, ["self_txn_ratio"])


def directional_flows(legs: DataFrame, semantics: str = BULK) -> DataFrame:
    """Incoming and outgoing counts and TWD sums, and the in/out count ratio."""
    return account_grain_features(
        legs,
        [
            "incoming_count",
            "outgoing_count",
            "incoming_amt_twd_sum",
            "outgoing_amt_twd_sum",
            "incoming_outgoing_ratio",
        ],
        semantics,
    )


def hour_profile(legs: DataFrame) -> DataFrame:
    """Mean hour of day and the share of legs at night (hours 0-5, null hours in the denominator)."""
    return account_grain_features(legs, ["hour_mean", "night_ratio"])


def currency_mix(legs: DataFrame) -> DataFrame:
    """Shares of legs in TWD, in USD and in anything else, by count."""
    return account_grain_features(legs, ["ratio_twd", "ratio_usd", "ratio_other"])


# ---------------------------------------------------------------- (account, partner)

def unique_counterparties(legs: DataFrame) -> DataFrame:
    """Distinct non-null counterparties per account over both directions."""
    return _per_account(legs.select("acct", "partner"), partner_counts, partner_counts)


def partner_counts(pairs: DataFrame) -> DataFrame:
    """Distinct partners per account from rows (acct, partner).

    A lone distinct count plans as a dedup on (acct, partner) followed by a count per
    account, so a hub's partners are spread over tasks before they are counted. Rows that
    lie in the task of their account stay there.
    """
    return pairs.groupBy("acct").agg(F.count_distinct("partner").alias("unique_counterparty"))


# ---------------------------------------------------------------- (account, channel)

def channel_usage(legs: DataFrame) -> DataFrame:
    """Distinct channels and the most frequent channel per account.

    Channels compare as exact text and nulls are skipped. Ties for the mode go to the
    lowest value in binary order; an account with no channel gets 'UNK' and 0.
    """
    return usage_of_channels(channel_counts(legs))


def channel_counts(legs: DataFrame) -> DataFrame:
    return legs.groupBy("acct", "channel_type").agg(F.count(F.lit(1)).alias("_legs"))


def usage_of_channels(per_channel: DataFrame) -> DataFrame:
    known = F.col("channel_type").isNotNull()
    rank = F.when(known, F.struct((-F.col("_legs")).alias("k"), F.col("channel_type").alias("c")))
    return per_channel.groupBy("acct").agg(
        F.count_if(known).alias("unique_channel"),
        F.coalesce(F.min_by(F.col("channel_type"), rank), F.lit("UNK")).alias("channel_type_mode"),
    )


# ---------------------------------------------------------------- (account, day)

def day_activity(legs: DataFrame, windows: tuple[int, ...] = RECENT_WINDOWS) -> DataFrame:
    """Gaps between transfer days and trailing activity per account.

    interarrival_days_mean / _std: mean and sample deviation of the day gaps between
    consecutive dated legs (same day gives 0); null below 2 and 3 dated legs.
    txn_count_{w}d / amt_twd_sum_{w}d: legs and TWD sum with txn_date >= last day - w,
    the last day being the account's own latest dated leg.

    The legs are first reduced to one row per (account, day). The gap statistics
    follow from those rows: the gaps sum to last - first, zero gaps add nothing to
    the squares, and each step between neighbouring days adds its square once. Undated
    legs form a row that counts nowhere, so every account with a leg has a result.
    """
    dated = F.col("txn_date").isNotNull()
    per_day = legs.groupBy("acct", "txn_date").agg(
        F.count_if(dated).alias("_n"), F.sum(F.when(dated, F.col("amt_twd"))).alias("_amt")
    )
    by_acct = Window.partitionBy("acct")
    in_order = by_acct.orderBy(F.asc_nulls_last("txn_date"))
    step = F.col("txn_date") - F.lag("txn_date").over(in_order)
    marked = per_day.withColumn("_step_sq", (step * step).cast("double")).withColumn(
        "_last", F.max("txn_date").over(by_acct)
    )
    recent = []
    for w in windows:
        inside = F.col("txn_date") >= F.col("_last") - F.lit(w)
        recent += [
            F.sum(F.when(inside, F.col("_n")).otherwise(F.lit(0))).alias(f"txn_count_{w}d"),
            F.sum(F.when(inside, F.col("_amt"))).alias(f"_amt_{w}"),
        ]
    agg = marked.groupBy("acct").agg(
        F.sum("_n").alias("_dated"),
        (F.max("txn_date") - F.min("txn_date")).cast("double").alias("_span"),
        F.sum("_step_sq").alias("_sq"),
        *recent,
    )
    outs = _day_finals(windows)
    return agg.select("acct", *outs)


def _day_finals(windows: tuple[int, ...]) -> list[Column]:
    """Gap and trailing-window features from their sums per account."""
    gaps = F.col("_dated") - F.lit(1)
    var = (F.coalesce(F.col("_sq"), F.lit(0.0)) - F.col("_span") * F.col("_span") / gaps) / (gaps - F.lit(1))
    outs = [
        F.when(F.col("_dated") >= 2, F.col("_span") / gaps).alias("interarrival_days_mean"),
        F.when(F.col("_dated") >= 3, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("interarrival_days_std"),
    ]
    for w in windows:
        outs += [
            F.coalesce(F.col(f"txn_count_{w}d"), F.lit(0)).cast("long").alias(f"txn_count_{w}d"),
            F.coalesce(F.col(f"_amt_{w}"), F.lit(0.0)).alias(f"amt_twd_sum_{w}d"),
        ]
    return outs


def interarrival_stats(legs: DataFrame) -> DataFrame:
    """Mean and sample deviation of the day gaps between an account's consecutive legs."""
    return day_activity(legs, ())


def trailing_activity(legs: DataFrame, windows: tuple[int, ...] = RECENT_WINDOWS) -> DataFrame:
    """Counts and TWD sums in the last 7, 30 and 90 days before each account's own last day."""
    return day_activity(legs, windows).drop("interarrival_days_mean", "interarrival_days_std")


# ---------------------------------------------------------------- (account, amount)

# Amounts are ranked inside ranges that are about 1/RANGES_PER_E wide, relative to the
# amount. Real amounts have two decimals, so a range holds few distinct ones.
RANGES_PER_E = 100


def exact_medians(per_amount: DataFrame) -> DataFrame:
    """Exact median of ``amt_twd`` per account from (acct, amt_twd, _n) counts.

    The median is the value at 0-based rank (n - 1) // 2, averaged with the value at
    n // 2 when n is even. Counts per value range show in which range each rank lies, and
    only the amounts of those ranges are put in order.
    """
    size = F.floor(F.log1p(F.abs("amt_twd")) * F.lit(RANGES_PER_E)).cast("long")
    ranged = per_amount.withColumn("_range", F.when(F.col("amt_twd") < 0, -size).otherwise(size))
    upto = (Window.unboundedPreceding, -1)

    in_order = Window.partitionBy("acct").orderBy("_range").rowsBetween(*upto)
    total = F.sum("_in_range").over(Window.partitionBy("acct"))
    middle = (
        ranged.groupBy("acct", "_range")
        .agg(F.sum("_n").alias("_in_range"))
        .select(
            "acct",
            "_range",
            "_in_range",
            F.coalesce(F.sum("_in_range").over(in_order), F.lit(0)).alias("_earlier"),
            ((total - 1) / 2).cast("long").alias("_lo"),
            (total / 2).cast("long").alias("_hi"),
        )
        .where((F.col("_earlier") <= F.col("_hi")) & (F.col("_lo") < F.col("_earlier") + F.col("_in_range")))
    )
    in_range = Window.partitionBy("acct", "_range").orderBy("amt_twd").rowsBetween(*upto)
    before = F.col("_earlier") + F.coalesce(F.sum("_n").over(in_range), F.lit(0))
    ranked = ranged.join(middle, ["acct", "_range"]).withColumn("_before", before)

    def at(rank: str) -> Column:
        holds = (F.col("_before") <= F.col(rank)) & (F.col(rank) < F.col("_before") + F.col("_n"))
        return F.max(F.when(holds, F.col("amt_twd")))

    picked = ranked.groupBy("acct").agg(at("_lo").alias("_lo"), at("_hi").alias("_hi"))
    return picked.select("acct", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(0.5)).alias("_median"))


def amount_counts(legs: DataFrame) -> DataFrame:
    """Legs per account and known amount."""
    known = legs.where(F.col("amt_twd").isNotNull())
    return known.groupBy("acct", "amt_twd").agg(F.count(F.lit(1)).alias("_n"))


def with_big_amounts(per_amount: DataFrame, accounts: DataFrame, semantics: str = BULK) -> DataFrame:
    """Add ``big_amt_count_twd`` to one row per account that carries ``amt_twd_std``.

    Counts the legs with amt_twd >= median + 3 x deviation. Bulk takes an undefined
    deviation as 0, so a one-amount account scores 1; on demand the count is 0 then. Null
    amounts never count. An amount may have several rows in ``per_amount``.
    """
    # Both grains are needed more than once; they are written once, side by side, so that the
    # log is read once for each.
    checkpoint_root(accounts.sparkSession)
    with ThreadPoolExecutor(2) as pool:
        accounts, per_amount = pool.map(lambda grain: grain.checkpoint(), (accounts, per_amount))
    spread = F.coalesce("amt_twd_std", F.lit(0.0)) if semantics == BULK else F.col("amt_twd_std")
    limits = (
        exact_medians(per_amount)
        .join(accounts.select("acct", "amt_twd_std"), "acct")
        .select("acct", (F.col("_median") + F.lit(BIG_AMOUNT_K) * spread).alias("_limit"))
    )
    # One limit per account meets a hub's many amounts; a skewed join splits those.
    big = per_amount.join(limits, "acct").where(F.col("amt_twd") >= F.col("_limit"))
    counted = big.groupBy("acct").agg(F.sum("_n").alias("_big"))
    count = F.coalesce("_big", F.lit(0)).cast("long")
    return accounts.join(counted, "acct", "left").withColumn("big_amt_count_twd", count).drop("_big")


def big_amount_count(legs: DataFrame, semantics: str = BULK) -> DataFrame:
    """Legs with amt_twd >= median + 3 x sample deviation, per account with a leg."""
    _check(semantics)

    def by_grain(busy: DataFrame) -> DataFrame:
        deviations = busy.groupBy("acct").agg(deviation(F.col("amt_twd")).alias("amt_twd_std"))
        return with_big_amounts(amount_counts(busy), deviations, semantics).select("acct", "big_amt_count_twd")

    def at_once(dealt: DataFrame) -> DataFrame:
        return _mark_big_amounts(dealt, semantics).groupBy("acct").agg(F.count_if("_is_big").alias("big_amt_count_twd"))

    return _per_account(legs.select("acct", "amt_twd"), at_once, by_grain)


def _mark_big_amounts(dealt: DataFrame, semantics: str) -> DataFrame:
    """Add ``_is_big`` to legs that lie in the task of their account."""
    amt, of_acct = F.col("amt_twd"), Window.partitionBy("acct")
    known = F.count(amt).over(of_acct)
    ordered = dealt.select(
        "*",
        F.row_number().over(of_acct.orderBy(F.asc_nulls_last("amt_twd"))).alias("_nth"),
        known.alias("_known"),
        F.when((known >= 2) & (F.min(amt).over(of_acct) == F.max(amt).over(of_acct)), F.lit(0.0))
        .otherwise(F.stddev_samp(amt).over(of_acct))
        .alias("_spread"),
    )
    low, high = (
        F.max(F.when(F.col("_nth") == F.floor((F.col("_known") + more) / 2), amt)).over(of_acct) for more in (1, 2)
    )
    spread = F.coalesce("_spread", F.lit(0.0)) if semantics == BULK else F.col("_spread")
    limit = low + (high - low) * F.lit(0.5) + F.lit(BIG_AMOUNT_K) * spread
    return ordered.withColumn("_is_big", amt >= limit).drop("_nth", "_known", "_spread")


# ---------------------------------------------------------------- busy accounts

# Accounts are counted in this many groups. Those of a group with more than BUSY_SHARE of all
# legs are busy, unless it has few legs in all.
ACCOUNT_GROUPS = 1 << 14
BUSY_SHARE = 0.005
BUSY_LEGS = 5_000


def _per_account(
    legs: DataFrame, at_once: Callable[[DataFrame], DataFrame], by_grain: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One row per account: ``at_once`` gets the legs of ordinary accounts, each account's in one task,
    and ``by_grain`` those of the few busy accounts, dealt anyhow. Both see packed ids."""
    checkpoint_root(legs.sparkSession)
    group = F.pmod(F.xxhash64("acct"), F.lit(ACCOUNT_GROUPS))
    counts = legs.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    most = F.greatest(F.sum("n").over(Window.partitionBy()) * BUSY_SHARE, F.lit(BUSY_LEGS))
    busy = [r["group"] for r in counts.withColumn("most", most).where("n > most").collect()]

    def packed(part: DataFrame) -> DataFrame:
        return part.withColumns({c: packed_id(F.col(c)) for c in ("acct", "partner") if c in part.columns})

    found = at_once(packed(legs.where(~group.isin(busy)) if busy else legs).repartition("acct"))
    if busy:
        found = found.unionByName(by_grain(packed(legs.where(group.isin(busy))).checkpoint()))
    return found.withColumn("acct", unpacked_id(F.col("acct")))


# ---------------------------------------------------------------- assembly

def _day_grain(legs: DataFrame) -> DataFrame:
    """One row per (account, day) carrying every decomposable partial the features need.

    Null days form their own row, so account totals stay complete. The per-day sum of
    squared deviations comes from Spark's numerically stable ``var_pop``.
    """
    amt = F.col("amt_twd")
    return legs.groupBy("acct", "txn_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(amt).alias("_na"),
        F.sum(amt).alias("_s"),
        F.max(amt).alias("_mx"),
        F.min(amt).alias("_mn"),
        (F.var_pop(amt) * F.count(amt)).alias("_m2"),
        F.sum("is_in").alias("_in"),
        F.sum("is_out").alias("_out"),
        F.sum(F.when(F.col("is_in") == 1, amt)).alias("_in_s"),
        F.sum(F.when(F.col("is_out") == 1, amt)).alias("_out_s"),
        F.sum("hour").alias("_hs"),
        F.count("hour").alias("_hn"),
        F.count_if(F.col("hour").between(0, NIGHT_LAST_HOUR)).alias("_night"),
        F.sum("self_flag").alias("_fs"),
        F.count("self_flag").alias("_fn"),
        F.count_if(F.col("currency_type") == TWD).alias("_twd"),
        F.count_if(F.col("currency_type") == USD).alias("_usd"),
    )


def _from_day_grain(days: DataFrame, semantics: str, windows: tuple[int, ...] = RECENT_WINDOWS) -> DataFrame:
    """Account-grain, gap and trailing-window features from the (account, day) rows.

    Windows here run per account over at most one row per active day. The sample
    deviation merges per-day parts with Chan's formula:
    M2 = Σ M2_d + Σ n_d (mean_d - mean)².
    """
    acct = Window.partitionBy("acct")
    dated = F.col("txn_date").isNotNull()
    in_order = Window.partitionBy("acct").orderBy(F.asc_nulls_last("txn_date"))
    mean_all = F.sum("_s").over(acct) / F.sum("_na").over(acct)
    spread = F.when(F.col("_na") > 0, F.col("_m2") + F.col("_na") * F.pow(F.col("_s") / F.col("_na") - mean_all, 2))
    prev = F.lag("txn_date").over(in_order)
    marked = (
        days.withColumn("_dev", spread)
        .withColumn("_step_sq", F.when(dated & prev.isNotNull(), F.pow((F.col("txn_date") - prev).cast("double"), 2)))
        .withColumn("_last", F.max("txn_date").over(acct))
    )
    recent = []
    for w in windows:
        inside = dated & (F.col("txn_date") >= F.col("_last") - F.lit(w))
        recent += [
            F.sum(F.when(inside, F.col("_n")).otherwise(F.lit(0))).cast("long").alias(f"txn_count_{w}d"),
            F.sum(F.when(inside, F.col("_s"))).alias(f"_amt_{w}"),
        ]
    agg = marked.groupBy("acct").agg(
        F.sum("_n").alias("txn_count"),
        F.sum("_na").alias("_na"),
        F.sum("_s").alias("_amt_sum"),
        F.max("_mx").alias("max_amt_twd"),
        F.min("_mn").alias("_mn"),
        F.sum("_dev").alias("_m2"),
        F.sum("_in").cast("long").alias("incoming_count"),
        F.sum("_out").cast("long").alias("outgoing_count"),
        F.sum("_in_s").alias("_in_sum"),
        F.sum("_out_s").alias("_out_sum"),
        F.sum("_hs").alias("_hs"),
        F.sum("_hn").alias("_hn"),
        F.sum("_night").alias("_night"),
        F.sum("_fs").alias("_fs"),
        F.sum("_fn").alias("_fn"),
        F.sum("_twd").alias("_twd"),
        F.sum("_usd").alias("_usd"),
        F.sum(F.when(dated, F.col("_n"))).alias("_dated"),
        (F.max("txn_date") - F.min("txn_date")).cast("double").alias("_span"),
        F.sum("_step_sq").alias("_sq"),
        *recent,
    )
    prepared = agg.withColumn(
        "avg_amt_twd", F.when(F.col("_na") > 0, F.col("_amt_sum") / F.col("_na"))
    ).withColumn(
        "amt_twd_std",
        F.when((F.col("_na") >= 2) & (F.col("_mn") == F.col("max_amt_twd")), F.lit(0.0)).when(
            F.col("_na") >= 2, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("_na") - 1))
        ),
    ).withColumn(
        "hour_mean", F.when(F.col("_hn") > 0, F.col("_hs") / F.col("_hn"))
    ).withColumn(
        "self_txn_ratio", F.when(F.col("_fn") > 0, F.col("_fs") / F.col("_fn"))
    )
    finals = _account_finals(semantics)
    outs = [finals[n].alias(n) for n in finals] + _day_finals(windows)
    return prepared.select("acct", *outs)


def account_features(legs: DataFrame, semantics: str = BULK) -> DataFrame:
    """All 28 features per account that has a leg, in the standard column order."""
    _check(semantics)
    return _per_account(
        legs,
        lambda dealt: _features_at_once(dealt, semantics),
        lambda busy: features_of_grains(feature_grains(busy), semantics),
    )


def _features_at_once(dealt: DataFrame, semantics: str) -> DataFrame:
    """The 28 features from legs that lie in the task of their account: they are put in order there, not moved."""
    of_acct, day = Window.partitionBy("acct"), F.col("txn_date")

    def nth_of(column: str) -> Column:
        return F.row_number().over(Window.partitionBy("acct", column).orderBy(column))

    step = (day - F.lag(day).over(of_acct.orderBy(F.asc_nulls_last("txn_date")))).cast("double")
    marked = dealt.withColumn("_new_partner", F.col("partner").isNotNull() & (nth_of("partner") == 1)).drop("partner")
    marked = marked.withColumn("_nth_of_channel", nth_of("channel_type"))
    marked = marked.withColumn("_step_sq", step * step).withColumn("_last", F.max(day).over(of_acct))
    marked = _mark_big_amounts(marked, semantics)

    channel = F.col("channel_type")
    use = F.when(channel.isNotNull(), F.struct((-F.col("_nth_of_channel")).alias("k"), channel.alias("c")))
    recent = []
    for w in RECENT_WINDOWS:
        inside = day >= F.col("_last") - F.lit(w)
        recent += [F.count_if(inside).alias(f"txn_count_{w}d"), F.sum(F.when(inside, F.col("amt_twd"))).alias(f"_amt_{w}")]
    sums = marked.groupBy("acct").agg(
        *_account_aggregates(),
        F.count(day).alias("_dated"),
        (F.max(day) - F.min(day)).cast("double").alias("_span"),
        F.sum("_step_sq").alias("_sq"),
        *recent,
        F.count_if("_is_big").alias("big_amt_count_twd"),
        F.count_if("_new_partner").alias("unique_counterparty"),
        F.count_if(channel.isNotNull() & (F.col("_nth_of_channel") == 1)).alias("unique_channel"),
        F.coalesce(F.min(use)["c"], F.lit("UNK")).alias("channel_type_mode"),
    )
    finals = [c.alias(name) for name, c in _account_finals(semantics).items()] + _day_finals(RECENT_WINDOWS)
    counted = ["big_amt_count_twd", "unique_counterparty", "unique_channel", "channel_type_mode"]
    return sums.select("acct", *finals, *counted).select("acct", *FEATURE_COLUMNS)


def feature_grains(legs: DataFrame) -> dict[str, DataFrame]:
    """What the features are computed from. Grains of separate logs can be put together by union."""
    return {
        "days": _day_grain(legs),
        "partners": legs.select("acct", "partner"),
        "channels": channel_counts(legs),
        "amounts": amount_counts(legs),
    }


def features_of_grains(grains: dict[str, DataFrame], semantics: str = BULK) -> DataFrame:
    """The 28 features per account. Only ``channels`` must have one row per account and channel."""
    _check(semantics)
    core = with_big_amounts(grains["amounts"], _from_day_grain(grains["days"], semantics), semantics)
    partners = partner_counts(grains["partners"])
    channels = usage_of_channels(grains["channels"])
    joined = core.join(partners, "acct", "left").join(channels, "acct", "left")
    fills = {
        "unique_counterparty": F.lit(0).cast("long"),
        "unique_channel": F.lit(0).cast("long"),
        "channel_type_mode": F.lit("UNK"),
    }
    return joined.select(
        "acct",
        *[(F.coalesce(F.col(c), fills[c]) if c in fills else F.col(c)).alias(c) for c in FEATURE_COLUMNS],
    )
