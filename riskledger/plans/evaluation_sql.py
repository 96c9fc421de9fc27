"""Reference SQL (DuckDB dialect) for the evaluation jobs over stored scores."""

# Distinct stored scores with y = 1 for accounts on the alert list (exact id).
LABELLED_CTE = """
WITH s AS (SELECT DISTINCT run_id, acct, prob FROM account_scores),
l AS (
    SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM alerts a WHERE a.acct = s.acct) THEN 1 ELSE 0 END AS y
    FROM s
)
"""

THRESHOLD_SCORES_SQL = """
SELECT DISTINCT run_id, acct, prob, CAST(prob >= 0.5 AS INTEGER) AS label FROM account_scores
"""

PREDICTION_SUMMARY_SQL = """
SELECT run_id, 0.5 AS threshold,
       CAST(count(DISTINCT acct) FILTER (WHERE prob >= 0.5) AS BIGINT) AS flagged,
       CAST(count(DISTINCT acct) AS BIGINT) AS scored
FROM account_scores GROUP BY run_id
"""

# Pairwise definition: correct pairs plus half the ties, over all positive-negative pairs.
ROC_AUC_SQL = LABELLED_CTE + """,
g AS (SELECT run_id, prob, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM l GROUP BY run_id, prob),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY prob
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM c GROUP BY run_id
"""

AVERAGE_PRECISION_SQL = LABELLED_CTE + """,
g AS (SELECT run_id, prob, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS k FROM l GROUP BY run_id, prob),
c AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY prob DESC) AS tp,
                sum(k) OVER (PARTITION BY run_id ORDER BY prob DESC) AS kk,
                sum(pos) OVER (PARTITION BY run_id) AS p FROM g)
SELECT run_id, CAST(max(p) AS BIGINT) AS positives,
       CASE WHEN max(p) > 0 THEN sum(pos / p * tp / kk) END AS average_precision
FROM c GROUP BY run_id
"""

F1_AT_THRESHOLD_SQL = LABELLED_CTE + """
SELECT run_id,
       CAST(count(*) FILTER (WHERE prob >= 0.5 AND y = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE prob >= 0.5 AND y = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE prob < 0.5 AND y = 1) AS BIGINT) AS fn,
       coalesce(2.0 * count(*) FILTER (WHERE prob >= 0.5 AND y = 1)
         / nullif(2 * count(*) FILTER (WHERE prob >= 0.5 AND y = 1) + count(*) FILTER (WHERE prob >= 0.5 AND y = 0)
                  + count(*) FILTER (WHERE prob < 0.5 AND y = 1), 0), 0.0) AS f1
FROM l GROUP BY run_id
"""

SCORE_LOG_LOSS_SQL = LABELLED_CTE + """
SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       avg(-(y * ln(least(greatest(prob, 1e-15), 1 - 1e-15))
             + (1 - y) * ln(1 - least(greatest(prob, 1e-15), 1 - 1e-15)))) AS log_loss
FROM l GROUP BY run_id
"""

SCORE_EVALUATION_REPORT_SQL = """
WITH a AS ({auc}), p AS ({ap}), f AS ({f1}), ll AS ({ll})
SELECT ll.run_id, ll.rows, a.positives, a.roc_auc, p.average_precision, f.f1, ll.log_loss
FROM ll JOIN a USING (run_id) JOIN p USING (run_id) JOIN f USING (run_id)
""".format(auc=ROC_AUC_SQL, ap=AVERAGE_PRECISION_SQL, f1=F1_AT_THRESHOLD_SQL, ll=SCORE_LOG_LOSS_SQL)

CHOOSE_THRESHOLD_SQL = LABELLED_CTE + """,
t AS (SELECT c.run_id, c.prob AS threshold, count(*) FILTER (WHERE l.prob >= c.prob) AS flagged,
             count(*) FILTER (WHERE l.prob >= c.prob AND y = 1) AS tp, count(*) FILTER (WHERE y = 1) AS p
      FROM (SELECT DISTINCT run_id, prob FROM l) c JOIN l USING (run_id) GROUP BY c.run_id, c.prob)
SELECT run_id, threshold, flagged, tp, tp / flagged AS precision,
       CASE WHEN p > 0 THEN tp / p END AS recall, 2.0 * tp / (flagged + p) AS f1
FROM t QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY 2.0 * tp / (flagged + p) DESC, threshold DESC) = 1
"""
