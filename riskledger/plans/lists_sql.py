"""Reference SQL (DuckDB dialect) for the list, label and filter jobs."""

from riskledger.plans.features_sql import FX_CTE

# Unicode white space (Python's str.isspace set), as an RE2 character class.
_SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LOAD_TRANSFERS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(txn_amt) THEN NULL ELSE txn_amt END AS txn_amt) FROM transfers
"""

PREDICT_LIST_SQL = "SELECT DISTINCT acct FROM predict_accounts WHERE acct IS NOT NULL"

ALERT_LIST_SQL = f"""
SELECT DISTINCT acct FROM alerts
WHERE acct IS NOT NULL AND NOT regexp_full_match(acct, '{_SPACE_CLASS}*')
"""

FX_FACTORS_SQL = FX_CTE + """
SELECT currency, CAST(factor AS DOUBLE) AS factor FROM fx
"""

TRANSFERS_TOUCHING_LIST_SQL = """
SELECT * FROM transfers
WHERE from_acct IN (SELECT acct FROM predict_accounts WHERE acct IS NOT NULL)
   OR to_acct IN (SELECT acct FROM predict_accounts WHERE acct IS NOT NULL)
"""

TRANSFERS_EXCLUDING_LIST_SQL = """
SELECT * FROM transfers
WHERE coalesce(from_acct NOT IN (SELECT acct FROM predict_accounts WHERE acct IS NOT NULL), TRUE)
  AND coalesce(to_acct NOT IN (SELECT acct FROM predict_accounts WHERE acct IS NOT NULL), TRUE)
"""

ACCOUNT_LABELS_SQL = """
SELECT e.acct, CAST(CASE WHEN a.acct IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM (SELECT from_acct AS acct FROM transfers WHERE from_acct IS NOT NULL
      UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL) e
LEFT JOIN (SELECT DISTINCT acct FROM alerts WHERE acct IS NOT NULL) a ON a.acct = e.acct
"""
