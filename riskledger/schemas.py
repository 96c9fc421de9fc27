"""Fixed schemas and column names shared by every job."""

from pyspark.sql import types as T

# The ten columns of the transfer log, in their stored order.
TRANSFER_COLUMNS = [
    "from_acct",
    "from_acct_type",
    "to_acct",
    "to_acct_type",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
]

TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("from_acct", T.StringType()),
        T.StructField("from_acct_type", T.StringType()),
        T.StructField("to_acct", T.StringType()),
        T.StructField("to_acct_type", T.StringType()),
        T.StructField("is_self_txn", T.StringType()),
        T.StructField("txn_amt", T.DoubleType()),
        T.StructField("txn_date", T.IntegerType()),
        T.StructField("txn_time", T.StringType()),
        T.StructField("currency_type", T.StringType()),
        T.StructField("channel_type", T.StringType()),
    ]
)

# What the routing jobs write: the log and the route of each row.
ROUTED_SCHEMA = T.StructType([*TRANSFER_SCHEMA, T.StructField("route", T.StringType())])

# The 28 per-account features, in output order: 27 numeric, then the one categorical.
NUMERIC_FEATURES = [
    "txn_count",
    "total_amt_twd",
    "avg_amt_twd",
    "max_amt_twd",
    "amt_twd_std",
    "big_amt_count_twd",
    "incoming_count",
    "outgoing_count",
    "incoming_amt_twd_sum",
    "outgoing_amt_twd_sum",
    "incoming_outgoing_ratio",
    "hour_mean",
    "night_ratio",
    "interarrival_days_mean",
    "interarrival_days_std",
    "txn_count_7d",
    "amt_twd_sum_7d",
    "txn_count_30d",
    "amt_twd_sum_30d",
    "txn_count_90d",
    "amt_twd_sum_90d",
    "unique_channel",
    "unique_counterparty",
    "self_txn_ratio",
    "ratio_twd",
    "ratio_usd",
    "ratio_other",
]
FEATURE_COLUMNS = NUMERIC_FEATURES[:22] + ["channel_type_mode"] + NUMERIC_FEATURES[22:]
CATEGORICAL_FEATURES = ["channel_type_mode"]

# Integer-valued features (stored as bigint); every other numeric feature is a double.
COUNT_FEATURES = {
    "txn_count",
    "big_amt_count_twd",
    "incoming_count",
    "outgoing_count",
    "txn_count_7d",
    "txn_count_30d",
    "txn_count_90d",
    "unique_channel",
    "unique_counterparty",
}

# Routes of a transfer by which ends are on the alert list.
ROUTES = ["both", "from_only", "to_only", "neither"]

# Trailing windows in days, counted back from an account's own last day.
RECENT_WINDOWS = (7, 30, 90)

BASE_CURRENCY = "TWD"
