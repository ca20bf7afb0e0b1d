import datetime as dt
import random
from decimal import Decimal

from quadrant.operators import settlement

FINE = "id long, member_id long, fine_date date, fine_amount decimal(10,2)"
PAYMENT = "id long, member_id long, payment_date date, payment_amount decimal(10,2), fine_id long"
DAY = dt.date(2018, 1, 1)


def one_by_one(fines, payments):
    """The rule as the desk would apply it by hand."""
    fines, payments = ({r[0]: r for r in rows}.values() for rows in (fines, payments))
    left = {f[0]: (f[3] or 0) - sum(p[3] or 0 for p in payments if p[4] == f[0]) for f in fines}
    out = []
    for p in sorted((p for p in payments if p[4] is None and p[3]), key=lambda p: (p[2], p[0])):
        money = p[3]
        for f in sorted(fines, key=lambda f: (f[2], f[0])):
            part = min(money, left[f[0]])
            if f[1] == p[1] and f[1] is not None and part > 0:
                out.append((p[0], f[0], p[1], part))
                left[f[0]] -= part
                money -= part
    return sorted(out)


def matched(spark, fines, payments):
    got = settlement.match_old_payments(spark.createDataFrame(fines, FINE), spark.createDataFrame(payments, PAYMENT))
    return sorted(tuple(r) for r in got.collect())


def test_payments_fill_the_oldest_fines_first(spark):
    fines = [(1, 7, DAY, Decimal(5)), (2, 7, DAY + dt.timedelta(1), Decimal(4))]
    payments = [(3, 7, DAY, Decimal(3), None), (4, 7, DAY, Decimal(5), None)]
    assert matched(spark, fines, payments) == [(3, 1, 7, 3), (4, 1, 7, 2), (4, 2, 7, 3)]
    assert matched(spark, fines, []) == matched(spark, [], payments) == []


def test_a_busy_member_is_matched_across_slices(spark):
    # Made-up fines and payments: one member has most of them, some amounts are
    # missing or end at the same sum, some rows are repeated or have no member.
    rng = random.Random(5)
    amount = lambda: rng.choice([None, Decimal(0), Decimal(5), Decimal(5), Decimal(10), Decimal("2.35")])
    member = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    date = lambda: DAY + dt.timedelta(rng.randrange(40))
    fines = [(i, member(), date(), amount()) for i in range(400)]
    payments = [(i, member(), date(), amount(), rng.choice([None, None, None, rng.randrange(450)])) for i in range(500)]
    want = one_by_one(fines, payments)
    assert len(want) > 300
    assert matched(spark, fines + fines[:20], payments + payments[:20]) == want
