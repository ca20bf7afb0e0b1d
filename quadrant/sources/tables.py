"""Declared lending tables: schemas, keys and rules as data.

A lending store exported to Parquet keeps its rows but not its rules: Spark's
Parquet tables accept NULL in a NOT NULL column and enforce no primary key,
CHECK or foreign key.  The specs below carry those declarations so that the
integrity jobs in ``quadrant.operators.integrity`` can enforce them in bulk.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quadrant.runtime import read_table


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    on_delete: str = "cascade"   # 'cascade' or 'set_null'
    on_update: str = "cascade"


@dataclass(frozen=True)
class TableSpec:
    """One declared table.

    ``required`` lists NOT NULL columns; ``varchar`` maps a text column to its
    declared length in characters; ``year`` names columns of the year type;
    ``decimals`` maps a column to ``(precision, scale)``; ``checks`` maps a
    column to a Spark SQL condition that must not be false; ``unique`` lists
    columns declared UNIQUE (compared case- and accent-insensitively, as the
    store's default collation does).
    """
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    primary_key: str = "id"
    unique: tuple[str, ...] = ()
    varchar: dict = field(default_factory=dict)
    year: tuple[str, ...] = ()
    decimals: dict = field(default_factory=dict)
    checks: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, D = T.LongType(), T.StringType(), T.DateType()
MONEY = T.DecimalType(10, 2)

CATEGORY = TableSpec(
    "category", _schema(("id", L), ("category_name", S)),
    required=("id", "category_name"), unique=("category_name",),
    varchar={"category_name": 100})

AUTHOR = TableSpec(
    "author", _schema(("id", L), ("first_name", S), ("last_name", S)),
    required=("id", "first_name"),
    varchar={"first_name": 100, "last_name": 100})

BOOK = TableSpec(
    "book", _schema(("id", L), ("title", S), ("author_id", L), ("category_id", L),
                    ("publication_year", T.ShortType()), ("copies_owned", T.IntegerType())),
    required=("id", "title", "author_id", "category_id", "publication_year",
              "copies_owned"),
    varchar={"title": 255}, year=("publication_year",),
    checks={"publication_year": "publication_year >= 1500",
            "copies_owned": "copies_owned >= 1"},
    foreign_keys=(ForeignKey("author_id", "author"),
                  ForeignKey("category_id", "category")))

MEMBER_STATUS = TableSpec(
    "member_status", _schema(("id", L), ("status_value", S)),
    required=("id", "status_value"), unique=("status_value",),
    varchar={"status_value": 50})

PATRON = TableSpec(
    "patron", _schema(("id", L), ("first_name", S), ("last_name", S),
                      ("joined_date", D), ("active_status_id", L)),
    required=("id", "first_name", "joined_date"),
    varchar={"first_name": 100, "last_name": 100},
    checks={"joined_date": "joined_date >= DATE'2000-01-01'"},
    foreign_keys=(ForeignKey("active_status_id", "member_status",
                             on_delete="set_null"),))

LOAN = TableSpec(
    "loan", _schema(("id", L), ("book_id", L), ("member_id", L),
                    ("loan_date", D), ("returned_date", D)),
    required=("id", "book_id", "member_id", "loan_date"),
    checks={"returned_date": "loan_date <= returned_date"},
    foreign_keys=(ForeignKey("book_id", "book"), ForeignKey("member_id", "patron")))

FINE = TableSpec(
    "fine", _schema(("id", L), ("member_id", L), ("loan_id", L),
                    ("fine_date", D), ("fine_amount", MONEY)),
    required=("id", "member_id", "loan_id", "fine_date", "fine_amount"),
    decimals={"fine_amount": (10, 2)},
    checks={"fine_amount": "fine_amount >= 0"},
    foreign_keys=(ForeignKey("member_id", "patron"), ForeignKey("loan_id", "loan")))

FINE_PAYMENT = TableSpec(
    "fine_payment", _schema(("id", L), ("member_id", L), ("payment_date", D),
                            ("payment_amount", MONEY)),
    required=("id", "member_id", "payment_date", "payment_amount"),
    decimals={"payment_amount": (10, 2)},
    checks={"payment_amount": "payment_amount >= 0"},
    foreign_keys=(ForeignKey("member_id", "patron"),))

RESERVATION_STATUS = TableSpec(
    "reservation_status", _schema(("id", L), ("status_value", S)),
    required=("id", "status_value"), unique=("status_value",),
    varchar={"status_value": 50})

RESERVATION = TableSpec(
    "reservation", _schema(("id", L), ("book_id", L), ("member_id", L),
                           ("reservation_date", D), ("status_id", L)),
    required=("id", "book_id", "member_id", "reservation_date", "status_id"),
    foreign_keys=(ForeignKey("book_id", "book"), ForeignKey("member_id", "patron"),
                  ForeignKey("status_id", "reservation_status")))

# Declaration order, parents before children.
LENDING_SPECS: dict[str, TableSpec] = {s.name: s for s in (
    CATEGORY, AUTHOR, BOOK, MEMBER_STATUS, PATRON, LOAN, FINE, FINE_PAYMENT,
    RESERVATION_STATUS, RESERVATION)}

# The nine tables a lending export carries (payments are not exported).
EXPORTED = ("category", "author", "book", "member_status", "patron", "loan",
            "fine", "reservation_status", "reservation")


def with_column(spec: TableSpec, name: str, dtype: T.DataType,
                references: ForeignKey | None = None) -> TableSpec:
    """The spec after ``ALTER TABLE ... ADD COLUMN name dtype`` (nullable),
    with an optional new foreign key."""
    schema = T.StructType(spec.schema.fields + [T.StructField(name, dtype, True)])
    fks = spec.foreign_keys + ((references,) if references else ())
    return replace(spec, schema=schema, foreign_keys=fks)


def parents_first(specs: dict[str, TableSpec]) -> list[str]:
    """Table names ordered so that every parent precedes its children."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(name: str) -> None:
        if name in seen or name not in specs:
            return
        seen.add(name)
        for fk in specs[name].foreign_keys:
            if fk.parent != name:
                visit(fk.parent)
        order.append(name)

    for n in specs:
        visit(n)
    return order


def read_lending(spark: SparkSession, data_dir: str,
                 names=EXPORTED, specs=LENDING_SPECS) -> dict[str, DataFrame]:
    """Read lending tables from ``data_dir`` with their declared schemas."""
    return {n: read_table(spark, data_dir, n, specs[n].schema) for n in names}
