"""What a ledger says about accounts and payees: balances, monthly payments, payees behind many names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import to_money
from ledgerlens.operators.components import components

MONEY = "decimal(18,2)"
# White space and ASCII punctuation but '@', at which a narration is cut into pieces.
PIECES = r"(?U)[\s!-/:-?\[-`{-~]+"


def average_balances(raw: DataFrame) -> DataFrame:
    """Average and lowest daily closing balance per account and month.

    Only days that a statement covers count, each once. A day closes with the balance of the
    account's last row that has one, in any statement. Rows are first reduced to one for each
    account and day, so a busy account weighs no more than a quiet one. Later loads of a
    statement change nothing.
    """
    statement = ["account_id", "statement_id"]
    first = raw.groupBy(*statement).agg(F.min("_loaded_at").alias("_loaded_at"), F.min("txn_date"))
    rows = raw.join(first.select(*statement, "_loaded_at"), [*statement, "_loaded_at"], "left_semi")
    spans = rows.groupBy(*statement).agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    covered = spans.select("account_id", F.explode(F.sequence("lo", "hi")).alias("day")).distinct().withColumn("covered", F.lit(True))
    closing = (rows.where("balance is not null").groupBy("account_id", F.col("txn_date").alias("day"))
               .agg(F.max_by(to_money("balance"), F.struct("_loaded_at", "statement_id", "seq")).alias("balance")))
    until = Window.partitionBy("account_id").orderBy("day")
    days = (covered.join(closing, ["account_id", "day"], "full").withColumn("balance", F.last("balance", ignorenulls=True).over(until))
            .where("covered and balance is not null"))
    lowest = F.min(F.struct("balance", "day"))
    return days.groupBy("account_id", F.trunc("day", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), (F.sum("balance").cast("double") / F.count(F.lit(1))).alias("average_balance"),
        lowest["balance"].alias("lowest_balance"), lowest["day"].alias("lowest_date"))


def payment_label(narration: str) -> Column:
    """A narration's words without case, punctuation, and pieces that hold a digit, such as reference numbers."""
    kept = F.filter(F.split(F.lower(narration), PIECES), lambda piece: (piece != "") & ~piece.rlike("[0-9]"))
    return F.array_join(kept, " ")


def monthly_payments(staged: DataFrame, least: int = 3) -> DataFrame:
    """What an account pays once a month, for at least ``least`` months in a row.

    Payments are alike if their :func:`payment_label` is; amounts may differ. A month without
    one, or with several, ends a run.
    """
    paid = staged.where("debit_amount > 0").withColumn("label", payment_label("narration")).where("label <> ''")
    number = F.year("txn_date") * 12 + F.month("txn_date")
    months = (paid.groupBy("account_id", "label", number.alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("txn_date").alias("date"), F.min("debit_amount").alias("amount")).where("n = 1"))
    order = Window.partitionBy("account_id", "label").orderBy("month")
    runs = months.withColumn("run", F.col("month") - F.row_number().over(order)).groupBy("account_id", "label", "run")
    return runs.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("payments"),
                    F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                    F.sum("amount").cast(MONEY).alias("total_amount")).where(F.col("payments") >= least).drop("run")


def payment_handles(narration: str) -> Column:
    """Every payment handle (name@provider) of a narration, in lower case."""
    parts = F.split(F.lower(narration), "@")

    def handle(place: Column) -> Column:
        before = F.regexp_extract(F.get(parts, place - 1), r"[a-z0-9._]+\z", 0)
        after = F.regexp_extract(F.get(parts, place), r"^[a-z0-9]+", 0)
        return F.when((before != "") & (after != ""), F.concat(before, F.lit("@"), after))

    places = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1))
    return F.filter(F.transform(places, handle), lambda found: found.isNotNull())


def payee_groups(staged: DataFrame) -> DataFrame:
    """Merchant names with the payee that they stand for, and their rows and spending.

    Names that share a payment handle, directly or through others, are one payee, called by
    its most frequent name. Each handle links its names to the first of them only, so a
    handle with very many names gives no pairs.
    """
    named = staged.where("merchant is not null")
    totals = named.groupBy("merchant").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("debit_amount").cast(MONEY).alias("debit_amount"))
    shared = named.select("merchant", F.explode(payment_handles("narration")).alias("handle")).distinct()
    links = shared.join(shared.groupBy("handle").agg(F.min("merchant").alias("first")), "handle")
    found = components(links.select(F.col("merchant").alias("a"), F.col("first").alias("b"))).withColumnRenamed("id", "merchant")
    grouped = totals.join(found, "merchant", "left").withColumn("component", F.coalesce("component", "merchant"))
    payees = grouped.groupBy("component").agg(F.min(F.struct(-F.col("txn_count"), "merchant"))["merchant"].alias("payee"))
    return grouped.join(payees, "component").select("merchant", "payee", "txn_count", "debit_amount")
