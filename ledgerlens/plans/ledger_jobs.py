"""Jobs over the ledger: each takes a session and a folder of bank tables.

Each job reads only the tables it needs; Catalyst prunes the columns it does
not use at the Parquet scan and pushes its filters there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import signed_amount
from ledgerlens.operators import accounts, features, ledger
from ledgerlens.operators.ranks import average_rank as rank_values
from ledgerlens.plans.io import write_parquet
from ledgerlens.plans.sql_fragments import (
    ACCOUNT_FEATURES, DISPONENTS, LOANS, MODEL_TABLE, POSTINGS, SIGNED, day_sql,
)
from ledgerlens.session import run_dir
from ledgerlens.sources.delimited import export_file
from ledgerlens.sources.tables import BankTables


def _postings(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return ledger.postings(BankTables(spark, folder).trans, columns)


FEATURE_INPUT = ledger.FEATURE_INPUT


def _loans(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.distinct_loans(BankTables(spark, folder).loan)


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model table, computed lazily (not written)."""
    t = BankTables(spark, folder)
    loans = ledger.distinct_loans(t.loan)
    labelled = loans.filter("status IS NOT NULL").select("account_id").distinct()
    trans = t.trans.join(labelled, "account_id", "left_semi")  # before copies are removed, which shuffles
    return features.model_table(ledger.postings(trans, FEATURE_INPUT), loans, t.disp)


TRAINING_TABLE_SQL = f"WITH {MODEL_TABLE} SELECT * FROM model_table"


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model table from the whole ledger, write it, and return the written table."""
    return write_parquet(model_table(spark, folder), run_dir(spark, "training_table"))


ACCOUNT_FEATURES_SQL = f"WITH {POSTINGS}, {ACCOUNT_FEATURES} SELECT * FROM account_features"


def account_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per account with postings."""
    return features.account_features(_postings(spark, folder, FEATURE_INPUT))


HISTORY_MONTHS_SQL = f"""WITH {POSTINGS}
SELECT account_id, min({day_sql()}) AS first_day, max({day_sql()}) AS last_day,
       CAST(floor(date_diff('day', min({day_sql()}), max({day_sql()})) / 30) AS INT) AS date_diff
FROM postings GROUP BY account_id"""


def history_months(spark: SparkSession, folder: str) -> DataFrame:
    """First and last posting day per account and the 30-day months between."""
    return features.history_months(_postings(spark, folder, ("account_id", "date")))


SIGNED_AMOUNT_SQL = f"WITH {POSTINGS} SELECT trans_id, {SIGNED} AS signed_amount FROM postings"


def signed_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's signed amount: withdrawals negative."""
    return _postings(spark, folder, ("type", "amount")).select(
        "trans_id", signed_amount().alias("signed_amount"))


CLEAN_TRANSACTIONS_SQL = f"""WITH {POSTINGS}
SELECT trans_id, account_id, date,
       CASE WHEN type = 'withdrawal in cash' THEN 'withdrawal' ELSE type END AS type,
       amount AS amount_trans, balance
FROM postings"""


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling columns of each posting."""
    return ledger.clean_transactions(_postings(spark, folder, FEATURE_INPUT))


PARSE_YYMMDD_SQL = f"""WITH {POSTINGS}
SELECT trans_id, {day_sql()} AS day, CAST(epoch({day_sql()}) AS BIGINT) AS epoch_seconds
FROM postings"""


def parse_yymmdd(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's calendar day and epoch seconds."""
    return ledger.parse_dates(_postings(spark, folder, ("date",)))


DISTINCT_POSTINGS_SQL = f"WITH {POSTINGS} SELECT * FROM postings"


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger without re-delivered copies."""
    return _postings(spark, folder)


SORT_LEDGER_SQL = f"""WITH {POSTINGS}
SELECT row_number() OVER (ORDER BY account_id, {day_sql()}, trans_id) AS seq, trans_id, account_id,
       CAST(epoch({day_sql()}) AS BIGINT) AS date_epoch, type, amount, balance
FROM postings"""


def sort_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Postings in account and date order, numbered, with epoch-second dates."""
    return ledger.sort_ledger(_postings(spark, folder, FEATURE_INPUT))


# The account that ``read_account`` loads by default.
DEFAULT_ACCOUNT = 10
READ_ACCOUNT_SQL = f"WITH {POSTINGS} SELECT * FROM postings WHERE account_id = {DEFAULT_ACCOUNT}"


def read_account(spark: SparkSession, folder: str, account_id: int = DEFAULT_ACCOUNT) -> DataFrame:
    """One account's postings; the filter reaches the Parquet scan."""
    trans = BankTables(spark, folder).trans
    return ledger.postings(trans.filter(F.col("account_id") == account_id))


LOAN_LEDGER_SQL = f"""WITH {POSTINGS}, {LOANS}
SELECT l.loan_id, l.amount AS amount_loan, l.duration, l.payments, l.status,
       p.trans_id, p.type, p.amount AS amount_trans, p.balance
FROM loans l LEFT JOIN postings p USING (account_id)"""


def loan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan beside every posting of its account, written as one CSV file."""
    rows = ledger.loan_ledger(_postings(spark, folder, ("account_id", "type", "amount", "balance")),
                             _loans(spark, folder))
    return export_file(rows, run_dir(spark, "loan_ledger"))


EXPORT_LOAN_FEATURES_SQL = f"""WITH {POSTINGS}, {LOANS}, {ACCOUNT_FEATURES}
SELECT l.loan_id, f.amount_std, f.amount_mean, f.num_transactions, f.total_withdrawn,
       f.average_withdrawn, f.balance_std, f.balance_mean, f.date_diff,
       l.amount AS amount_loan, l.duration, l.status
FROM loans l JOIN account_features f USING (account_id)"""


def loan_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan's full feature row, labelled or not, without ``account_id``."""
    return features.loan_features(_postings(spark, folder, FEATURE_INPUT),
                                  _loans(spark, folder)).drop("account_id")


def export_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write every loan's feature row as one CSV file with header; return the file read back."""
    rows = loan_feature_rows(spark, folder)
    return export_file(rows, run_dir(spark, "export_loan_features"))


OFFER_CANDIDATES_SQL = f"""WITH {POSTINGS}, {ACCOUNT_FEATURES}, {DISPONENTS},
offers AS (
  SELECT f.*, (balance_mean - 2 * balance_std) * date_diff AS amount_loan,
         CASE WHEN date_diff <= 18 THEN 12 WHEN date_diff <= 36 THEN 24
              WHEN date_diff <= 54 THEN 48 ELSE 60 END AS duration
  FROM account_features f
  WHERE account_id NOT IN (SELECT account_id FROM loan)
    AND num_transactions >= 10 AND (date_diff = 0 OR num_transactions >= 3 * date_diff))
SELECT o.account_id AS loan_id, average_withdrawn, balance_std, balance_mean, date_diff,
       amount_loan, duration, CASE WHEN d.account_id IS NULL THEN 0 ELSE 1 END AS disp
FROM offers o LEFT JOIN disponents d USING (account_id)
WHERE amount_loan >= 0"""


def offer_candidate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of offers to active accounts without a loan (lazy)."""
    t = BankTables(spark, folder)
    return features.offer_candidates(ledger.postings(t.trans, FEATURE_INPUT), t.loan, t.disp)


def offer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Size offers for active loanless accounts, write the candidate table, return it."""
    return write_parquet(offer_candidate_rows(spark, folder), run_dir(spark, "offer_candidates"))


LOAN_OFFER_SQL = f"""WITH {POSTINGS}, {ACCOUNT_FEATURES}
SELECT account_id, (balance_mean - 2 * balance_std) * date_diff AS amount_loan,
       CASE WHEN date_diff <= 18 THEN 12 WHEN date_diff <= 36 THEN 24
            WHEN date_diff <= 54 THEN 48 ELSE 60 END AS duration,
       0 AS payments
FROM account_features"""


def loan_offer(spark: SparkSession, folder: str) -> DataFrame:
    """An offer for every account with postings, unfiltered."""
    return features.loan_offer(features.account_features(_postings(spark, folder, FEATURE_INPUT)))


ACTIVE_ACCOUNTS_SQL = f"""WITH {POSTINGS}, {ACCOUNT_FEATURES}
SELECT account_id, num_transactions, date_diff FROM account_features
WHERE num_transactions >= 10 AND (date_diff = 0 OR num_transactions >= 3 * date_diff)"""


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts active enough to size an offer, with and without loans."""
    return features.active_accounts(features.account_features(_postings(spark, folder, FEATURE_INPUT)))


ACCOUNTS_WITHOUT_LOAN_SQL = f"""WITH {POSTINGS}
SELECT * FROM postings WHERE account_id NOT IN (SELECT account_id FROM loan)"""


def accounts_without_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of accounts that have no loan."""
    return ledger.accounts_without_loan(_postings(spark, folder), BankTables(spark, folder).loan)


ACCOUNT_TIMELINE_SQL = f"""WITH {POSTINGS}, {LOANS},
states AS (SELECT account_id, arg_min(status, loan_id) AS status FROM loans GROUP BY account_id)
SELECT p.account_id, p.trans_id, {day_sql('p.date')} AS day, p.balance, p.operation, p.amount,
       CASE WHEN s.account_id IS NULL THEN 'no loan' WHEN s.status = 1 THEN 'paid'
            WHEN s.status = -1 THEN 'unpaid' WHEN s.status IS NULL THEN 'unknown'
            ELSE 'other' END AS loan_state
FROM postings p LEFT JOIN states s USING (account_id)"""


def account_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting's balance timeline row, tagged by its account's loan outcome."""
    timeline_cols = ("account_id", "date", "balance", "operation", "amount")
    return ledger.account_timeline(_postings(spark, folder, timeline_cols), _loans(spark, folder))


AVERAGE_RANK_SQL = f"""WITH {POSTINGS}
SELECT trans_id, CASE WHEN amount IS NULL THEN NULL
  ELSE (rank() OVER (ORDER BY amount) + count(*) OVER (PARTITION BY amount) - 1
        + rank() OVER (ORDER BY amount)) / 2.0 END AS amount_rank
FROM postings"""


def average_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every posting by amount over the whole ledger; ties share their mean rank."""
    ranked = rank_values(_postings(spark, folder, ("amount",)),
                         "amount", ["trans_id"], "amount_rank")
    return ranked.select("trans_id", "amount_rank")


PIVOT_SUM_SQL = f"""WITH {POSTINGS}
SELECT year({day_sql()}) AS year,
       sum(CASE WHEN type = 'credit' THEN amount END) AS credit,
       sum(CASE WHEN type = 'withdrawal' THEN amount END) AS withdrawal,
       sum(CASE WHEN type = 'withdrawal in cash' THEN amount END) AS withdrawal_in_cash
FROM postings WHERE amount IS NOT NULL GROUP BY 1"""


def pivot_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total posted amount per calendar year and posting type."""
    from ledgerlens.operators.profile import pivot_sum as pivot
    rows = ledger.with_day(_postings(spark, folder, ("date", "type", "amount"))) \
        .withColumn("year", F.year("day"))
    wide = pivot(rows.filter(F.col("amount").isNotNull()), "type", "year", "amount",
                 ["credit", "withdrawal", "withdrawal in cash"])
    return wide.select(F.col("year").cast("int"), "credit", "withdrawal",
                       F.col("withdrawal in cash").alias("withdrawal_in_cash"))


FLAG_DISPONENT_SQL = f"""WITH {DISPONENTS}
SELECT a.account_id, CASE WHEN d.account_id IS NULL THEN 0 ELSE 1 END AS disp,
       CASE WHEN d.account_id IS NULL THEN 'no_disponent' ELSE 'disponent' END AS disp_label
FROM account a LEFT JOIN disponents d USING (account_id)"""


def flag_disponent(spark: SparkSession, folder: str) -> DataFrame:
    """Disponent flag of every account."""
    t = BankTables(spark, folder)
    return accounts.flag_disponent(t.account, t.disp)


DISPONENT_ACCOUNTS_SQL = """SELECT DISTINCT account_id FROM disp
WHERE type = 'DISPONENT' AND account_id IN (SELECT account_id FROM loan)"""


def disponent_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Loan accounts that have a disponent."""
    t = BankTables(spark, folder)
    return accounts.disponent_accounts(t.loan, t.disp)


LOAN_ACCOUNT_CARDS_SQL = """SELECT c.card_id, d.account_id, c.type AS card_type
FROM card c JOIN disp d USING (disp_id)
WHERE d.account_id IN (SELECT account_id FROM loan)"""


def loan_account_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards held on loan accounts, with the card type."""
    t = BankTables(spark, folder)
    return accounts.loan_account_cards(t.card, t.disp, t.loan)


BINARY_STATUS_SQL = f"""WITH {LOANS}
SELECT loan_id, status, CASE WHEN status IS NULL THEN NULL WHEN status = 1 THEN 1 ELSE 0 END AS label
FROM loans"""


def binary_status(spark: SparkSession, folder: str) -> DataFrame:
    """Binary repayment label of every loan; unknown stays unknown."""
    return _loans(spark, folder).select(
        "loan_id", "status", features.binary_status().alias("label"))


FILTER_ROWS_SQL = f"WITH {LOANS} SELECT * FROM loans WHERE status = 1 AND duration IN (12, 24, 36)"


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repaid short- and medium-term loans."""
    return accounts.repaid_short_loans(_loans(spark, folder))


DROP_INCOMPLETE_SQL = f"""SELECT loan_id FROM ({EXPORT_LOAN_FEATURES_SQL})
WHERE status IS NOT NULL AND amount_std IS NOT NULL AND amount_mean IS NOT NULL
  AND num_transactions IS NOT NULL AND total_withdrawn IS NOT NULL AND average_withdrawn IS NOT NULL
  AND balance_std IS NOT NULL AND balance_mean IS NOT NULL AND date_diff IS NOT NULL
  AND amount_loan IS NOT NULL AND duration IS NOT NULL"""


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose feature row and label are complete."""
    rows = loan_feature_rows(spark, folder)
    return rows.na.drop(subset=[*features.ACCOUNT_FEATURES, "amount_loan", "duration", "status"]) \
        .select("loan_id")


ONE_HOT_TYPE_SQL = f"""WITH {POSTINGS}
SELECT trans_id, CAST(type = 'credit' AS INT) AS type_credit,
       CAST(type IN ('withdrawal', 'withdrawal in cash') AS INT) AS type_withdrawal
FROM postings"""


def one_hot_type(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot columns of the normalised posting type."""
    from ledgerlens.functions.ledger import normalized_type
    from ledgerlens.operators.encode import one_hot
    rows = _postings(spark, folder, ("type",)).select(
        "trans_id", normalized_type("type").alias("type"))
    return one_hot(rows, "type", ["credit", "withdrawal"])


BINARY_ENCODE_TYPE_SQL = f"""WITH {POSTINGS}, levels AS (
  SELECT type, CAST(row_number() OVER (ORDER BY type) AS INT) AS n FROM (SELECT DISTINCT type FROM postings))
SELECT trans_id, (n >> 1) % 2 AS type_0, n % 2 AS type_1 FROM postings JOIN levels USING (type)"""


def binary_encode_type(spark: SparkSession, folder: str) -> DataFrame:
    """The raw posting type as the bits of its alphabetical level number."""
    from ledgerlens.operators.encode import binary_encode
    rows = _postings(spark, folder, ("type",))
    return binary_encode(rows, "type", ["credit", "withdrawal", "withdrawal in cash"])
