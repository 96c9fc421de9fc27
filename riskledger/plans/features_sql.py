"""Reference SQL (DuckDB dialect) for the feature jobs, over views named after the
standard tables. Each constant states in plain SQL what the job of the same name
returns; the tests run both and compare."""

# One multiplication factor to TWD per currency code.
FX_CTE = """
WITH fx AS (
    SELECT currency,
           CASE unit WHEN 'per_1' THEN twd WHEN 'per_100' THEN twd / 100 ELSE 1.0 END AS factor
    FROM fx_rates
    UNION ALL
    SELECT 'TWD', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx_rates WHERE currency = 'TWD')
)
"""

# The log with its TWD amount, parsed hour and same-owner flag.
CONVERTED_CTE = FX_CTE + """,
t AS (
    SELECT tr.*,
           CASE WHEN isnan(tr.txn_amt) THEN NULL ELSE tr.txn_amt END * coalesce(fx.factor, 1.0) AS amt_twd,
           CASE WHEN regexp_full_match(tr.txn_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 AND try_cast(split_part(tr.txn_time, ':', 1) AS INTEGER) <= 23
                 AND try_cast(split_part(tr.txn_time, ':', 2) AS INTEGER) <= 59
                 AND try_cast(split_part(tr.txn_time, ':', 3) AS INTEGER) <= 59
                THEN try_cast(split_part(tr.txn_time, ':', 1) AS INTEGER) END AS hour,
           CASE tr.is_self_txn WHEN 'Y' THEN 1.0 WHEN 'N' THEN 0.0 END AS self_flag
    FROM transfers tr LEFT JOIN fx ON tr.currency_type = fx.currency
)
"""

# The converted log seen from both ends (a self-loop gives two legs).
LEGS_CTE = CONVERTED_CTE + """,
legs AS (
    SELECT from_acct AS acct, to_acct AS partner, 1 AS is_out, amt_twd, txn_date, hour, self_flag,
           channel_type, currency_type
    FROM t WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, 0, amt_twd, txn_date, hour, self_flag, channel_type, currency_type
    FROM t WHERE to_acct IS NOT NULL
)
"""

ACCOUNT_LEGS_SQL = LEGS_CTE + """
SELECT acct, partner, CAST(is_out AS INTEGER) AS is_out, amt_twd, txn_date, hour, self_flag,
       channel_type, currency_type
FROM legs
"""

ACCOUNT_AMOUNT_STATS_SQL = LEGS_CTE + """
SELECT acct, CAST(count(*) AS BIGINT) AS txn_count, sum(amt_twd) AS total_amt_twd,
       avg(amt_twd) AS avg_amt_twd, max(amt_twd) AS max_amt_twd, stddev_samp(amt_twd) AS amt_twd_std
FROM legs GROUP BY acct
"""

ACCOUNT_SELF_RATIO_SQL = LEGS_CTE + """
SELECT acct, avg(self_flag) AS self_txn_ratio FROM legs GROUP BY acct
"""

ACCOUNT_FLOWS_SQL = LEGS_CTE + """
SELECT acct,
       CAST(count(*) FILTER (WHERE is_out = 0) AS BIGINT) AS incoming_count,
       CAST(count(*) FILTER (WHERE is_out = 1) AS BIGINT) AS outgoing_count,
       coalesce(sum(amt_twd) FILTER (WHERE is_out = 0), 0.0) AS incoming_amt_twd_sum,
       coalesce(sum(amt_twd) FILTER (WHERE is_out = 1), 0.0) AS outgoing_amt_twd_sum,
       CAST(count(*) FILTER (WHERE is_out = 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE is_out = 1), 0) AS incoming_outgoing_ratio
FROM legs GROUP BY acct
"""

ACCOUNT_COUNTERPARTIES_SQL = LEGS_CTE + """
SELECT acct, CAST(count(DISTINCT partner) AS BIGINT) AS unique_counterparty FROM legs GROUP BY acct
"""

ACCOUNT_HOUR_PROFILE_SQL = LEGS_CTE + """
SELECT acct, avg(hour) AS hour_mean,
       CAST(count(*) FILTER (WHERE hour BETWEEN 0 AND 5) AS DOUBLE) / count(*) AS night_ratio
FROM legs GROUP BY acct
"""

ACCOUNT_CHANNELS_SQL = LEGS_CTE + """,
per_channel AS (
    SELECT acct, channel_type, count(*) AS n FROM legs WHERE channel_type IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT acct, channel_type,
           row_number() OVER (PARTITION BY acct ORDER BY n DESC, channel_type) AS r
    FROM per_channel
)
SELECT a.acct, CAST(count(DISTINCT l.channel_type) AS BIGINT) AS unique_channel,
       coalesce(any_value(r.channel_type), 'UNK') AS channel_type_mode
FROM (SELECT DISTINCT acct FROM legs) a
JOIN legs l ON l.acct = a.acct
LEFT JOIN ranked r ON r.acct = a.acct AND r.r = 1
GROUP BY a.acct
"""

ACCOUNT_CURRENCY_MIX_SQL = LEGS_CTE + """
SELECT acct,
       CAST(count(*) FILTER (WHERE currency_type = 'TWD') AS DOUBLE) / count(*) AS ratio_twd,
       CAST(count(*) FILTER (WHERE currency_type = 'USD') AS DOUBLE) / count(*) AS ratio_usd,
       CAST(count(*) FILTER (WHERE currency_type IS DISTINCT FROM 'TWD' AND currency_type IS DISTINCT FROM 'USD')
            AS DOUBLE) / count(*) AS ratio_other
FROM legs GROUP BY acct
"""

ACCOUNT_INTERARRIVAL_SQL = LEGS_CTE + """,
gaps AS (
    SELECT acct, txn_date - lag(txn_date) OVER (PARTITION BY acct ORDER BY txn_date) AS gap
    FROM legs WHERE txn_date IS NOT NULL
)
SELECT a.acct, avg(g.gap) AS interarrival_days_mean, stddev_samp(g.gap) AS interarrival_days_std
FROM (SELECT DISTINCT acct FROM legs) a LEFT JOIN gaps g ON g.acct = a.acct
GROUP BY a.acct
"""

ACCOUNT_RECENT_ACTIVITY_SQL = LEGS_CTE + """,
marked AS (SELECT *, max(txn_date) OVER (PARTITION BY acct) AS last_day FROM legs)
SELECT acct,
       CAST(count(*) FILTER (WHERE txn_date >= last_day - 7) AS BIGINT) AS txn_count_7d,
       coalesce(sum(amt_twd) FILTER (WHERE txn_date >= last_day - 7), 0.0) AS amt_twd_sum_7d,
       CAST(count(*) FILTER (WHERE txn_date >= last_day - 30) AS BIGINT) AS txn_count_30d,
       coalesce(sum(amt_twd) FILTER (WHERE txn_date >= last_day - 30), 0.0) AS amt_twd_sum_30d,
       CAST(count(*) FILTER (WHERE txn_date >= last_day - 90) AS BIGINT) AS txn_count_90d,
       coalesce(sum(amt_twd) FILTER (WHERE txn_date >= last_day - 90), 0.0) AS amt_twd_sum_90d
FROM marked GROUP BY acct
"""

ACCOUNT_BIG_AMOUNTS_SQL = LEGS_CTE + """,
limits AS (
    SELECT acct, median(amt_twd) + 3 * coalesce(stddev_samp(amt_twd), 0) AS lim FROM legs GROUP BY acct
)
SELECT l.acct, CAST(count(*) FILTER (WHERE l.amt_twd >= m.lim) AS BIGINT) AS big_amt_count_twd
FROM legs l JOIN limits m USING (acct) GROUP BY l.acct
"""

# On demand: one row per transfer touching the listed account (a self-loop once).
_ON_DEMAND_CTE = LEGS_CTE + """,
req AS (SELECT acct FROM predict_accounts WHERE acct IS NOT NULL),
ids AS (SELECT DISTINCT acct FROM req),
rows_of AS (
    SELECT i.acct, t.*, (t.to_acct = i.acct) AS incoming, (t.from_acct = i.acct) AS outgoing
    FROM ids i JOIN t ON t.from_acct = i.acct OR t.to_acct = i.acct
)
"""

ON_DEMAND_AMOUNT_STATS_SQL = _ON_DEMAND_CTE + """,
stats AS (
    SELECT acct, CAST(count(*) AS BIGINT) AS txn_count, coalesce(sum(amt_twd), 0.0) AS total_amt_twd,
           avg(amt_twd) AS avg_amt_twd, max(amt_twd) AS max_amt_twd, stddev_samp(amt_twd) AS amt_twd_std,
           median(amt_twd) AS med
    FROM rows_of GROUP BY acct
),
big AS (
    SELECT s.acct, CAST(count(r.amt_twd) FILTER (WHERE r.amt_twd >= s.med + 3 * s.amt_twd_std) AS BIGINT) AS n
    FROM stats s JOIN rows_of r USING (acct) GROUP BY s.acct
)
SELECT q.acct, s.txn_count, s.total_amt_twd, s.avg_amt_twd, s.max_amt_twd, s.amt_twd_std,
       CASE WHEN s.acct IS NULL THEN NULL ELSE coalesce(b.n, 0) END AS big_amt_count_twd
FROM req q LEFT JOIN stats s USING (acct) LEFT JOIN big b USING (acct)
"""

ON_DEMAND_FLOWS_SQL = _ON_DEMAND_CTE + """,
flows AS (
    SELECT acct,
           CAST(count(*) FILTER (WHERE incoming) AS BIGINT) AS incoming_count,
           CAST(count(*) FILTER (WHERE outgoing) AS BIGINT) AS outgoing_count,
           coalesce(sum(amt_twd) FILTER (WHERE incoming), 0.0) AS incoming_amt_twd_sum,
           coalesce(sum(amt_twd) FILTER (WHERE outgoing), 0.0) AS outgoing_amt_twd_sum
    FROM rows_of GROUP BY acct
),
partners AS (
    SELECT acct, count(DISTINCT p) AS n FROM (
        SELECT acct, from_acct AS p FROM rows_of WHERE incoming
        UNION ALL SELECT acct, to_acct FROM rows_of WHERE outgoing
    ) GROUP BY acct
)
SELECT q.acct, f.incoming_count, f.outgoing_count, f.incoming_amt_twd_sum, f.outgoing_amt_twd_sum,
       CAST(f.incoming_count AS DOUBLE) / greatest(f.outgoing_count, 1) AS incoming_outgoing_ratio,
       CAST(p.n AS BIGINT) AS unique_counterparty
FROM req q LEFT JOIN flows f USING (acct) LEFT JOIN partners p USING (acct)
"""

PREDICT_LIST_COVERAGE_SQL = """
WITH listed AS (
    SELECT acct, count(*) AS listed FROM predict_accounts WHERE acct IS NOT NULL GROUP BY acct
)
SELECT l.acct, CAST(l.listed AS BIGINT) AS listed,
       CAST((SELECT count(*) FROM transfers t WHERE t.from_acct = l.acct OR t.to_acct = l.acct) AS BIGINT)
         AS transfer_rows
FROM listed l
"""

TWD_VOLUME_BY_CURRENCY_SQL = CONVERTED_CTE + """
SELECT currency_type, CAST(count(*) AS BIGINT) AS transfers,
       coalesce(any_value(fx.factor), 1.0) AS factor,
       CAST(count(amt) AS BIGINT) AS amount_rows, sum(amt) AS txn_amt_sum,
       sum(amt * coalesce(fx.factor, 1.0)) AS amt_twd_sum
FROM (SELECT *, CASE WHEN isnan(txn_amt) THEN NULL ELSE txn_amt END AS amt FROM transfers) tr
LEFT JOIN fx ON tr.currency_type = fx.currency
GROUP BY currency_type
"""

HOURLY_PROFILE_SQL = CONVERTED_CTE + """
SELECT hour, CAST(count(*) AS BIGINT) AS transfers FROM t GROUP BY hour
"""

ACCOUNT_HISTORY_SQL = """
WITH busiest AS (
    SELECT to_acct AS a FROM transfers WHERE to_acct IS NOT NULL
    GROUP BY to_acct ORDER BY count(*) DESC, to_acct LIMIT 1
)
SELECT transfers.* FROM transfers, busiest WHERE from_acct = a OR to_acct = a
"""
