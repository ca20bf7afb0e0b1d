import datetime

import pytest

from quadrant.operators import lending
from quadrant.plans import lending as plans
from tests.compare import assert_same_rows

CASES = [
    (plans.fines_by_member, plans.FINE_TOTAL_PER_MEMBER_SQL),
    (plans.fine_totals_compared, plans.CHARGED_VERSUS_LOAN_FINES_SQL),
    (plans.fine_payment_balance, plans.MEMBER_BALANCE_SQL),
    (plans.match_old_payments, plans.OLD_PAYMENTS_APPLIED_SQL),
    (plans.book_supply, plans.COPIES_NEEDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lending_report_matches_sql(spark, data_root, job, sql, folder):
    import os
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def test_fine_charged_to_other_member(spark):
    # Member 2 is charged a fine on member 1's loan.
    loan = spark.createDataFrame([(10, 5, 1, None, None)],
                                 "id long, book_id long, member_id long, loan_date date, returned_date date")
    fine = spark.createDataFrame([(1, 2, 10, None, 3.5)],
                                 "id long, member_id long, loan_id long, fine_date date, fine_amount double") \
        .selectExpr("id", "member_id", "loan_id", "fine_date", "CAST(fine_amount AS DECIMAL(10,2)) AS fine_amount")
    patron = spark.createDataFrame([(1, "A", None), (2, "B", "C")], "id long, first_name string, last_name string")
    by_fine = {r.member_id: float(r.total_fine) for r in lending.fines_by_member(fine).collect()}
    on_loans = {r.member_id: float(r.total_fines)
                for r in lending.member_fine_total(patron, loan, fine).collect()}
    assert by_fine == {2: 3.5}
    assert on_loans == {1: 3.5}
    cmp = {r.member_id: r.differs for r in lending.fine_totals_compared(fine, loan).collect()}
    assert cmp == {1: True, 2: True}


def made_up_desk(spark):
    """Made-up members, books, loans and reservations."""
    day = datetime.date
    member = spark.createDataFrame([(1, "Ana", "Ruiz"), (2, "Bo", None)], "id long, first_name string, last_name string")
    book = spark.createDataFrame([(1, "Maps"), (2, "Tides")], "id long, title string")
    loan = spark.createDataFrame([
        (1, 1, 1, day(2024, 5, 1), None), (2, 2, 1, day(2024, 5, 2), day(2024, 5, 9)), (3, 2, 2, day(2024, 6, 1), None),
        (4, 2, None, day(2024, 5, 3), None), (5, 9, 1, day(2024, 5, 4), None)],
        "id long, book_id long, member_id long, loan_date date, returned_date date")
    return member, book, loan


def test_open_loans_need_book_member_and_an_earlier_day(spark):
    member, book, loan = made_up_desk(spark)
    day = datetime.date
    assert [tuple(r) for r in lending.member_open_loans(loan, book, 1).collect()] == [("Maps", day(2024, 5, 1))]
    assert [tuple(r) for r in lending.open_loans(loan, member, book, "2024-06-01").collect()] == [("Ana", "Ruiz", "Maps", day(2024, 5, 1))]
    assert lending.open_loans(loan, member, book, "2024-06-02").count() == 2


def test_fines_add_up_over_a_members_loans(spark):
    member, _, loan = made_up_desk(spark)
    fine = spark.sql("SELECT * FROM VALUES (1L, 1.50BD), (1L, 2.25BD), (2L, 1.00BD), (4L, 9.00BD), (7L, 5.00BD) AS t(loan_id, fine_amount)")
    got = {r.member_id: (r.first_name, float(r.total_fines)) for r in lending.member_fine_total(member, loan, fine).collect()}
    assert got == {1: ("Ana", 4.75)}


def test_pending_reservations_ignore_the_case_of_completed(spark):
    member, _, _ = made_up_desk(spark)
    status = spark.createDataFrame([(1, "Pending"), (2, "COMPLETED"), (3, "complét\u00e9d")], "id long, status_value string")
    day = datetime.date(2024, 7, 1)
    reservation = spark.createDataFrame([(1, 1, 1, day), (1, 2, 2, day), (1, 2, None, day), (2, 1, 1, day)],
                                        "book_id long, member_id long, status_id long, reservation_date date")
    assert [tuple(r) for r in lending.pending_reservations(reservation, member, status, 1).collect()] == [(day, "Ana", "Ruiz", "Pending")]
