"""The lending desk's reports.

Most reports are inner equi-joins from a foreign key to a primary key, as the
store declares them, without business rules: there is no due date, and member
status is not consulted.  :func:`fine_payment_balance` subtracts payments, and
:func:`book_supply` looks at stock.

Scale notes.  ``loan`` is the largest table and one member (an inter-library
desk account) may hold a large share of it, so joins on ``member_id`` are left
to adaptive execution's skew-join splitting, and aggregates are pushed below
joins wherever the result allows it: fines are summed per loan before they meet
the loans, and per member before they meet the member rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.runtime import bounded_broadcast

MONEY_TOTAL = "decimal(20,2)"


def fines_by_member(fine: DataFrame) -> DataFrame:
    """Total fine amount per ``fine.member_id``, as the fine table records it.

    Null member ids form their own group, as SQL grouping does.  Partial
    aggregation runs before the shuffle, so a member with a huge share of the
    fines costs one row per task, not one row per fine.
    """
    return (fine.groupBy("member_id")
            .agg(F.sum("fine_amount").cast(MONEY_TOTAL).alias("total_fine")))


def member_open_loans(loan: DataFrame, book: DataFrame, member_id=None) -> DataFrame:
    """Unreturned loans of one member (or of every member when ``member_id``
    is None, with the member id added) with their book titles."""
    open_ = loan.filter(F.col("returned_date").isNull())
    if member_id is not None:
        open_ = open_.filter(F.col("member_id") == F.lit(member_id))
    joined = open_.alias("l").join(book.alias("b"), F.col("l.book_id") == F.col("b.id"))
    cols = [F.col("b.title").alias("title"), F.col("l.loan_date").alias("loan_date")]
    if member_id is None:
        cols = [F.col("l.member_id").alias("member_id")] + cols
    return joined.select(*cols)


def open_loans(loan: DataFrame, member: DataFrame, book: DataFrame,
               as_of=None) -> DataFrame:
    """Unreturned loans made strictly before ``as_of`` (default: today), with
    the member's names and the book's title.  Not an overdue list."""
    cutoff: Column = F.current_date() if as_of is None else F.lit(
        _dt.date.fromisoformat(str(as_of)))
    open_ = loan.filter(F.col("returned_date").isNull() & (F.col("loan_date") < cutoff))
    return (open_.alias("l")
            .join(member.alias("m"), F.col("l.member_id") == F.col("m.id"))
            .join(book.alias("b"), F.col("l.book_id") == F.col("b.id"))
            .select("m.first_name", "m.last_name", "b.title", "l.loan_date"))


def _fines_per_loan_member(loan: DataFrame, fine: DataFrame) -> DataFrame:
    """Sum of fine amounts over the rows of ``loan JOIN fine ON fine.loan_id =
    loan.id``, grouped by ``loan.member_id``.

    Equivalent to joining then summing, but each side is collapsed first:
    fines to one row per loan id, then loan rows (each carrying its loan's sum,
    so repeated loan rows still multiply) to one row per member.
    """
    per_loan = (fine.groupBy("loan_id")
                .agg(F.sum("fine_amount").alias("loan_fines")))
    return (loan.select("id", "member_id")
            .join(per_loan, F.col("id") == F.col("loan_id"))
            .groupBy("member_id")
            .agg(F.sum("loan_fines").alias("on_loans")))


def member_fine_total(member: DataFrame, loan: DataFrame, fine: DataFrame,
                      member_id=None) -> DataFrame:
    """For every member (or one), the total of fines recorded on the member's
    loans, with the member's names.  ``fine.member_id`` is ignored.

    Groups by member id and both names, so one id stored under two names gives
    two rows, each with the full total; members without a joined fine give no
    row.
    """
    if member_id is not None:
        member = member.filter(F.col("id") == F.lit(member_id))
        loan = loan.filter(F.col("member_id") == F.lit(member_id))
    totals = _fines_per_loan_member(loan, fine)
    return (member.alias("m")
            .join(totals.alias("t"), F.col("m.id") == F.col("t.member_id"))
            .groupBy(F.col("m.id").alias("member_id"), "m.first_name", "m.last_name")
            .agg(F.sum("t.on_loans").cast(MONEY_TOTAL).alias("total_fines")))


def pending_reservations(reservation: DataFrame, member: DataFrame,
                         status: DataFrame, book_id=None,
                         completed: str = "Completed") -> DataFrame:
    """Reservations of a book (or of every book, with the book id added) whose
    status is not ``completed`` under the store's case- and
    accent-insensitive collation, with member names and status."""
    res = reservation
    if book_id is not None:
        res = res.filter(F.col("book_id") == F.lit(book_id))
    st = status.filter(F.collate(F.col("status_value"), "UNICODE_CI_AI")
                       != F.lit(completed))
    joined = (res.alias("r")
              .join(member.alias("m"), F.col("r.member_id") == F.col("m.id"))
              .join(bounded_broadcast(st).alias("s"), F.col("r.status_id") == F.col("s.id")))
    cols = ["r.reservation_date", "m.first_name", "m.last_name", "s.status_value"]
    if book_id is None:
        cols = ["r.book_id"] + cols
    return joined.select(*cols)


def fine_totals_compared(fine: DataFrame, loan: DataFrame) -> DataFrame:
    """Per member id: fines charged to the member (``fine.member_id``) beside
    fines on the member's loans (``loan.member_id``), and whether they
    differ, null counting as unequal to a number and equal to null."""
    charged = (fine.filter(F.col("member_id").isNotNull())
               .groupBy("member_id").agg(F.sum("fine_amount").alias("charged")))
    on_loans = _fines_per_loan_member(
        loan.filter(F.col("member_id").isNotNull()), fine)
    both = charged.join(on_loans, "member_id", "full_outer")
    return both.select(
        "member_id",
        F.col("charged").cast(MONEY_TOTAL).alias("charged"),
        F.col("on_loans").cast(MONEY_TOTAL).alias("on_loans"),
        (~F.col("charged").eqNullSafe(F.col("on_loans"))).alias("differs"))


def fine_payment_balance(fine: DataFrame, payment: DataFrame) -> DataFrame:
    """Per ``fine.member_id``: fines charged, payments linked to these fines
    (whoever paid), and what is left to pay, negative after an overpayment.

    Repeated rows of one id count once, missing amounts as nothing.  Payments
    are summed per fine before they meet the fines, so instalments never
    charge a fine twice.
    """
    def total(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)

    paid = (payment.where("fine_id IS NOT NULL").dropDuplicates(["id"])
            .groupBy("fine_id").agg(F.sum("payment_amount").alias("paid")))
    return (fine.dropDuplicates(["id"]).join(paid, F.col("id") == F.col("fine_id"), "left")
            .groupBy("member_id").agg(total("fine_amount").alias("charged"), total("paid").alias("paid"))
            .withColumn("outstanding", (F.col("charged") - F.col("paid")).cast(MONEY_TOTAL)))


def book_supply(book: DataFrame, loan: DataFrame, reservation: DataFrame, status: DataFrame,
                pending: str = "Pending") -> DataFrame:
    """Per book: copies owned, out and free, pending reservations, and the most
    copies out on one day with the first such day.

    A loan is out from its day up to, not including, the day of return.  Loans
    are summed to one change per book and day before the running count, whose
    windows thus hold a calendar of days at most, however popular a book is.
    """
    loans = loan.dropDuplicates(["id"]).select("book_id", "loan_date", "returned_date")
    out = loans.where("returned_date IS NULL").groupBy("book_id").agg(F.count("*").alias("on_loan"))
    changes = (loans.where("returned_date IS NULL OR returned_date > loan_date")
               .select("book_id", F.inline(F.array(F.struct(F.col("loan_date").alias("day"), F.lit(1).alias("change")),
                                                   F.struct(F.col("returned_date").alias("day"), F.lit(-1).alias("change")))))
               .where("day IS NOT NULL").groupBy("book_id", "day").agg(F.sum("change").alias("change")))
    level = F.sum("change").over(Window.partitionBy("book_id").orderBy("day"))
    peak = (changes.withColumn("level", level).groupBy("book_id")
            .agg(F.max(F.struct("level", (-F.unix_date("day")).alias("before"))).alias("peak"))
            .select("book_id", F.col("peak.level").alias("peak_on_loan"), F.date_from_unix_date(-F.col("peak.before")).alias("peak_date")))
    open_ = bounded_broadcast(status.where(F.collate(F.col("status_value"), "UNICODE_CI_AI") == F.lit(pending))
                              .select(F.col("id").alias("status_id")).distinct())
    waiting = (reservation.dropDuplicates(["id"]).join(open_, "status_id")
               .groupBy("book_id").agg(F.count("*").alias("waiting")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    books = book.dropDuplicates(["id"]).select(F.col("id").alias("book_id"), "title", "copies_owned")
    return (books.join(out, "book_id", "left").join(waiting, "book_id", "left").join(peak, "book_id", "left")
            .select("book_id", "title", "copies_owned", count("on_loan"),
                    (F.col("copies_owned") - F.coalesce(F.col("on_loan"), F.lit(0))).cast("long").alias("free"),
                    count("waiting"), count("peak_on_loan"), "peak_date"))
