"""Lending reports over a folder of exported lending tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns the report DataFrame.
Parameters are the desk's usual ones: member 1 and book 1 (the inter-library
desk account and the most borrowed book) and ``as_of`` 2024-12-01 standing
in for today, so that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import lending, settlement
from quadrant.runtime import read_table
from quadrant.sources.tables import read_lending

DESK_MEMBER = 1
BUSY_BOOK = 1
AS_OF = "2024-12-01"


def fines_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["fine"])
    return lending.fines_by_member(t["fine"])


def member_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["loan", "book"])
    return lending.member_open_loans(t["loan"], t["book"], DESK_MEMBER)


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["loan", "patron", "book"])
    return lending.open_loans(t["loan"], t["patron"], t["book"], as_of=AS_OF)


def member_fine_total(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["patron", "loan", "fine"])
    return lending.member_fine_total(t["patron"], t["loan"], t["fine"])


def pending_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["reservation", "patron", "reservation_status"])
    return lending.pending_reservations(t["reservation"], t["patron"],
                                        t["reservation_status"], BUSY_BOOK)


def fine_totals_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["fine", "loan"])
    return lending.fine_totals_compared(t["fine"], t["loan"])


def fine_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return lending.fine_payment_balance(read_table(spark, data_dir, "fine"), read_table(spark, data_dir, "fine_payment"))


def match_old_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.match_old_payments(read_table(spark, data_dir, "fine"), read_table(spark, data_dir, "fine_payment"))


def book_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_lending(spark, data_dir, ["book", "loan", "reservation", "reservation_status"])
    return lending.book_supply(t["book"], t["loan"], t["reservation"], t["reservation_status"])


# Reference SQL (DuckDB dialect, tables as views under their names) for
# the totals; tests compare the Spark jobs with it.

FINE_TOTAL_PER_MEMBER_SQL = """
SELECT member_id, CAST(sum(fine_amount) AS DECIMAL(20,2)) AS total_fine
FROM fine GROUP BY member_id
"""

CHARGED_VERSUS_LOAN_FINES_SQL = """
WITH charged AS (
  SELECT member_id, sum(fine_amount) AS charged FROM fine
  WHERE member_id IS NOT NULL GROUP BY member_id),
on_loans AS (
  SELECT l.member_id, sum(f.fine_amount) AS on_loans
  FROM fine f JOIN loan l ON f.loan_id = l.id
  WHERE l.member_id IS NOT NULL GROUP BY l.member_id)
SELECT coalesce(c.member_id, o.member_id) AS member_id,
       CAST(c.charged AS DECIMAL(20,2)) AS charged,
       CAST(o.on_loans AS DECIMAL(20,2)) AS on_loans,
       c.charged IS DISTINCT FROM o.on_loans AS differs
FROM charged c FULL OUTER JOIN on_loans o ON c.member_id = o.member_id
"""

MEMBER_BALANCE_SQL = """
WITH f AS (SELECT DISTINCT ON (id) * FROM fine),
p AS (SELECT DISTINCT ON (id) * FROM fine_payment),
linked AS (
  SELECT f.member_id, sum(p.payment_amount) AS paid FROM p JOIN f ON p.fine_id = f.id GROUP BY 1),
charged AS (SELECT member_id, coalesce(sum(fine_amount), 0) AS charged FROM f GROUP BY 1)
SELECT c.member_id, c.charged, coalesce(l.paid, 0) AS paid, c.charged - coalesce(l.paid, 0) AS outstanding
FROM charged c LEFT JOIN linked l ON c.member_id IS NOT DISTINCT FROM l.member_id
"""

OLD_PAYMENTS_APPLIED_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM fine_payment),
linked AS (SELECT fine_id, sum(payment_amount) AS paid FROM p WHERE fine_id IS NOT NULL GROUP BY 1),
dues AS (
  SELECT f.id, f.member_id, f.fine_date, coalesce(f.fine_amount, 0) - coalesce(l.paid, 0) AS amount
  FROM (SELECT DISTINCT ON (id) * FROM fine) f LEFT JOIN linked l ON l.fine_id = f.id),
d AS (
  SELECT *, sum(amount) OVER (PARTITION BY member_id ORDER BY fine_date, id) AS upto FROM dues WHERE amount > 0),
o AS (
  SELECT id, member_id, payment_amount AS amount,
         sum(payment_amount) OVER (PARTITION BY member_id ORDER BY payment_date, id) AS upto
  FROM p WHERE fine_id IS NULL AND payment_amount > 0)
SELECT o.id, d.id, o.member_id, least(o.upto, d.upto) - greatest(o.upto - o.amount, d.upto - d.amount) AS amount
FROM o JOIN d ON o.member_id = d.member_id AND o.upto - o.amount < d.upto AND d.upto - d.amount < o.upto
"""

COPIES_NEEDED_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM loan),
r AS (SELECT DISTINCT ON (id) * FROM reservation),
days AS (
  SELECT DISTINCT a.book_id, a.loan_date AS day FROM l a WHERE a.returned_date IS NULL OR a.returned_date > a.loan_date),
levels AS (
  SELECT d.book_id, d.day, count(*) AS n FROM days d JOIN l
    ON l.book_id = d.book_id AND l.loan_date <= d.day AND (l.returned_date IS NULL OR l.returned_date > d.day)
  GROUP BY 1, 2),
peaks AS (
  SELECT DISTINCT ON (book_id) book_id, n, day FROM levels ORDER BY book_id, n DESC, day)
SELECT b.id, b.title, b.copies_owned,
       (SELECT count(*) FROM l WHERE l.book_id = b.id AND l.returned_date IS NULL) AS on_loan,
       b.copies_owned - (SELECT count(*) FROM l WHERE l.book_id = b.id AND l.returned_date IS NULL) AS free,
       (SELECT count(*) FROM r JOIN reservation_status s ON r.status_id = s.id
        WHERE r.book_id = b.id AND lower(strip_accents(s.status_value)) = 'pending') AS waiting,
       coalesce(p.n, 0) AS peak_on_loan, p.day AS peak_date
FROM (SELECT DISTINCT ON (id) * FROM book) b LEFT JOIN peaks p ON p.book_id = b.id
"""
