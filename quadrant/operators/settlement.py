"""Which fines a member's payments settle.

Payments once named no fine.  They are matched to what the member still owed,
oldest first on both sides: lay a member's debts end to end on one line and the
payments on another, and a payment settles the debts that it lies beside.

The lines are running totals.  Their ends, sorted together, cut a member's money
into pieces, each of which belongs to the next debt and the next payment that end
there or later.  So the match needs no join of debts with payments, and its rows
are at most as many as both together.  Members with very many rows are split into
range slices, which pass on their totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.operators import sequential
from quadrant.operators.sequential import SLICE

MONEY = "decimal(20,2)"


def open_dues(fine: DataFrame, payment: DataFrame) -> DataFrame:
    """``member_id, day, id, amount`` of every fine with money left to pay once
    the payments that name it are taken off."""
    paid = payment.where("fine_id IS NOT NULL").groupBy("fine_id").agg(F.sum("payment_amount").alias("paid"))
    left = F.coalesce("fine_amount", F.lit(0)) - F.coalesce("paid", F.lit(0))
    return (fine.join(paid, F.col("id") == F.col("fine_id"), "left")
            .select("member_id", F.col("fine_date").alias("day"), "id", left.cast(MONEY).alias("amount"))
            .where("amount > 0"))


def _ends(money: DataFrame) -> DataFrame:
    """``member_id, pays, id, upto``: where each amount ends on its member's line."""
    line = ["member_id", "pays"]
    ordered = sequential.order_by_range(money, [*line, "day", "id"])
    earlier = sequential.before_slice(ordered, line, F.sum("amount"), lambda w: F.sum("_end").over(w) - F.col("_end"))
    own = F.sum("amount").over(Window.partitionBy(*line, SLICE).orderBy("day", "id"))
    return earlier.select(*line, "id", (own + F.col("_before")).cast(MONEY).alias("upto"))


def match_old_payments(fine: DataFrame, payment: DataFrame) -> DataFrame:
    """``payment_id, fine_id, member_id, amount``: the part of each payment without
    a fine that settles each of the member's unpaid fines.

    Fines stand in (``fine_date``, ``id``) order, payments in (``payment_date``,
    ``id``) order.  Each payment fills the first fine not yet full, and what is
    left of it goes to the next.  Money or debts left over give no row.  Rows of
    one table that are equal in ``id`` count once, missing amounts as nothing, and
    rows without a member are left out.
    """
    payment = payment.dropDuplicates(["id"])
    old = (payment.where("fine_id IS NULL AND payment_amount > 0")
           .select("member_id", "payment_date", "id", F.col("payment_amount").cast(MONEY)))
    dues = open_dues(fine.dropDuplicates(["id"]), payment)
    columns = ["member_id", "pays", "day", "id", "amount"]
    money = (dues.withColumn("pays", F.lit(False)).select(*columns)
             .union(old.toDF("member_id", "day", "id", "amount").withColumn("pays", F.lit(True)).select(*columns)))
    ends = sequential.order_by_range(_ends(money.where("member_id IS NOT NULL")), ["member_id", "upto", "pays"])

    # The next fine and payment, looked for in the row's slice, then in later ones.
    sides = {"fine_id": F.when(~F.col("pays"), F.col("id")), "payment_id": F.when(F.col("pays"), F.col("id"))}
    in_slice = F.struct(F.max("upto").alias("upto"),
                        *[F.min_by(i, F.when(i.isNotNull(), F.col("upto"))).alias(name) for name, i in sides.items()])

    def around(w):
        later = w.rowsBetween(1, Window.unboundedFollowing)
        return F.struct(F.lag("_end.upto").over(w).alias("upto"),
                        *[F.first(f"_end.{name}", ignorenulls=True).over(later).alias(name) for name in sides])

    backwards = Window.partitionBy("member_id", SLICE).orderBy(F.desc("upto"), F.desc("pays"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.lead("upto").over(backwards), "_before.upto", F.lit(0))
    pieces = sequential.before_slice(ends, ["member_id"], in_slice, around).select(
        *[F.coalesce(F.last(i, ignorenulls=True).over(so_far), f"_before.{name}").alias(name) for name, i in sides.items()],
        "member_id", (F.col("upto") - start).cast("decimal(10,2)").alias("amount"))
    return (pieces.where("fine_id IS NOT NULL AND payment_id IS NOT NULL AND amount > 0")
            .select("payment_id", "fine_id", "member_id", "amount"))
