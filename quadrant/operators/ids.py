"""New keys for new rows, and the loan-issuing procedure over a batch.

Keys are handed out above the table's highest id in a stated order.  A
global ``row_number`` would sort every new row in one task, so the rows are
range-sorted into slices instead and numbered with the exact running count of
:mod:`quadrant.operators.sequential` (one summary row per slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators import sequential
from quadrant.sources import versioned

LOAN_COLUMNS = ["id", "book_id", "member_id", "loan_date", "returned_date"]


def high_water_mark(existing: DataFrame, id_col: str = "id") -> int:
    """The largest id in ``existing``, counting every row (0 when empty)."""
    h = existing.agg(F.max(id_col)).first()[0]
    return int(h) if h is not None else 0


def assign_ids(new: DataFrame, existing: DataFrame, order: list[str],
               id_col: str = "id") -> DataFrame:
    """Give ``new`` rows ids ``h + 1, h + 2, ...`` in ``order`` with no gaps,
    ``h`` being the highest id in ``existing``.  ``order`` must be a total
    order (end it with a unique column)."""
    h = high_water_mark(existing, id_col)
    staged = new.withColumns({"_all": F.lit(0), "_one": F.lit(1)})
    ordered = sequential.order_by_range(staged, ["_all"] + list(order))
    ranked = sequential.running_sum(ordered, "_all", "_one", "_n")
    return ranked.withColumn(id_col, F.lit(h) + F.col("_n")).drop("_all", "_one", "_n")


def _missing_keys(requests: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Distinct non-null request keys with no parent row, flagged."""
    keys = requests.where(F.col(column).isNotNull()).select(F.col(column).alias("_k")).distinct()
    return (keys.join(parent.select(F.col("id").alias("_k")), "_k", "left_anti")
            .select(F.col("_k").alias(column), F.lit(True).alias(f"_no_{column}")))


def loan_decisions(requests: DataFrame, book: DataFrame, member: DataFrame) -> DataFrame:
    """Each request with ``reason`` NULL (accepted) or the first true of
    missing_value, unknown_book, unknown_member.  Stock, member status and
    open loans are not checked."""
    r = requests
    for col, parent in (("book_id", book), ("member_id", member)):
        r = r.join(_missing_keys(requests, col, parent), col, "left")
    nulls = (F.col("book_id").isNull() | F.col("member_id").isNull()
             | F.col("loan_date").isNull())
    reason = (F.when(nulls, "missing_value")
              .when(F.col("_no_book_id").isNotNull(), "unknown_book")
              .when(F.col("_no_member_id").isNotNull(), "unknown_member"))
    return r.withColumn("reason", reason).drop("_no_book_id", "_no_member_id")


def batch_key(requests: DataFrame) -> str:
    """A fingerprint of a request batch's content, independent of row order."""
    h = F.xxhash64(*[F.col(c) for c in requests.columns])
    row = requests.agg(F.count("*"), F.sum(h.cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}".replace("-", "m").replace("None", "0")


def issue_loans(requests: DataFrame, loan: DataFrame, book: DataFrame, member: DataFrame,
                loan_dir: str, key: str | None = None) -> DataFrame:
    """Run the loan-issuing procedure over a batch of ``reservation_id,
    book_id, member_id, loan_date`` requests.

    Accepted requests, in (loan_date, reservation_id) order, become open
    loans with ids above the highest loan id (of ``loan`` plus earlier
    batches appended under ``loan_dir``) and are appended there together with
    the outcome.  A rerun of a committed batch appends nothing and returns
    the recorded outcome.  Returns ``reservation_id, status, reason,
    loan_id``.
    """
    spark = requests.sparkSession
    key = key or batch_key(requests)
    done = versioned.committed_batch(spark, loan_dir, key)
    if done is None:
        current = versioned.read_appended(spark, loan_dir, "loan", loan.select(*LOAN_COLUMNS))
        decided = loan_decisions(requests, book, member)
        accepted = assign_ids(decided.where(F.col("reason").isNull()), current,
                              ["loan_date", "reservation_id"])
        new_loans = accepted.select("id", "book_id", "member_id", "loan_date",
                                    F.lit(None).cast("date").alias("returned_date"))
        outcome = decided.join(accepted.select("reservation_id", F.col("id").alias("loan_id")),
                               "reservation_id", "left").select(
            "reservation_id",
            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
            "reason", "loan_id")
        done = versioned.append_once({"loan": new_loans, "outcome": outcome}, loan_dir, key)
    return spark.read.parquet(done["outcome"])
