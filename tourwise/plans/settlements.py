"""Money between the registry and its tour operators: account statements, charges against tours, and balances kept as
ledger rows stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tourwise.operators.current_state import current_state
from tourwise.sources.sinks import Warehouse
from tourwise.sources.stages import plan_merge

MONEY = "decimal(28,2)"


def _money() -> Column:
    return F.coalesce(F.col("money"), F.lit(0)).cast("decimal(18,2)")


def account_statements(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per account and month, from its first entry to its last: opening balance, what was added by kind, closing balance.

    Both tables are current states. Entries are summed by month before anything else, so the busiest account is as small as
    any other afterwards.
    """
    entries = ledger.where("enabled = 1").withColumns({"month": F.trunc(F.coalesce("datetime", "changed"), "month"), "money": _money()})
    booking = (F.col("mode") == 0) & (F.col("qid") > 0)
    kind = F.when(F.col("mode") == 1, "topups").when(booking, "bookings").otherwise("other")
    kinds = ("topups", "bookings", "other")
    months = entries.groupBy("bindrid", "month").agg(
        *(F.coalesce(F.sum(F.when(kind == k, F.col("money"))), F.lit(0)).cast(MONEY).alias(k) for k in kinds), F.count("*").alias("entries"))
    order = Window.partitionBy("bindrid").orderBy("month")
    total = sum(F.col(k) for k in kinds)
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month"))
    booked = months.withColumns({"closing": F.sum(total).over(order), "until": until})
    # Every month stands for itself and for the months without entries after it.
    rows = booked.select("*", F.posexplode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("later", "at"))
    own = lambda c: F.when(F.col("later") == 0, F.col(c)).otherwise(F.lit(0))
    return rows.join(accounts.select(F.col("rid").alias("account_id"), "operatorid", "currency"), F.col("bindrid") == F.col("account_id")).select(
        "account_id", F.col("at").alias("month"), F.col("operatorid").alias("operator_id"), "currency",
        (F.col("closing") - F.when(F.col("later") == 0, total).otherwise(0)).cast(MONEY).alias("opening_balance"),
        *(own(k).cast(MONEY).alias(k) for k in kinds), F.col("closing").cast(MONEY).alias("closing_balance"), own("entries").cast("long").alias("entries"))


def booking_charge_audit(tours: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tours whose charges are missing, repeated, on another operator's account, or left over from a deleted tour.

    All tables are current states. Charges are summed by booking before they meet the tours.
    """
    charged = ledger.where("enabled = 1 AND mode = 0 AND qid > 0").select(F.col("qid").alias("booking"), "bindrid", _money().alias("money"))
    owners = accounts.select(F.col("rid").alias("account"), "operatorid")
    # An operator other than the tour's is there exactly if the least or the greatest one is another.
    charges = charged.join(owners, F.col("bindrid") == F.col("account"), "left").groupBy("booking").agg(
        F.count("*").alias("n"), F.sum("money").alias("money"), F.min("operatorid").alias("least"), F.max("operatorid").alias("greatest"))
    live, n = F.coalesce(F.col("enabled") == 1, F.lit(False)), F.coalesce("n", F.lit(0).cast("long"))
    findings = {
        "uncharged": live & (n == 0), "repeated": n > 1,
        "other_operator": F.coalesce((F.col("least") != F.col("tid")) | (F.col("greatest") != F.col("tid")), F.lit(False)),
        "deleted_charged": ~live & (n > 0)}
    found = tours.where("qid > 0").join(charges, F.col("qid") == F.col("booking"), "left").select(
        "rid", "qid", F.col("tid").alias("operator_id"), n.alias("charges"), F.coalesce("money", F.lit(0)).cast(MONEY).alias("charged_money"),
        *(found.alias(name) for name, found in findings.items()))
    return found.where(" OR ".join(findings))


BALANCES, ENTRIES = "account_balances", "balance_entries"


def _amounts(entries: DataFrame, sign: int) -> DataFrame:
    """What entries add to their accounts, or with ``sign`` -1 take back; those that don't count add nothing."""
    counts = F.coalesce(F.col("enabled") == 1, F.lit(False)).cast("int") * sign
    return entries.where("bindrid IS NOT NULL").select(
        F.col("bindrid").alias("account_id"), (_money() * counts).cast(MONEY).alias("balance"), counts.cast("long").alias("entries"))


def update_balances(warehouse: Warehouse, rows: DataFrame) -> None:
    """Bring the table of balances up to date with new ledger rows.

    The old amounts of the entries are taken back and the new ones added. The balances and the entries they stand for go live
    in one commit, so rows that come again change nothing.
    """
    amounts = _amounts(rows, 0)
    if warehouse.live_path(ENTRIES):
        stored = warehouse.read(ENTRIES)
        before = stored.join(rows.select("rid").distinct(), "rid", "left_semi").select(*stored.columns)
        after = current_state(before.unionByName(rows.select(*stored.columns)))
        amounts = amounts.unionByName(_amounts(before, -1)).unionByName(warehouse.read(BALANCES))
    else:
        after = current_state(rows)
    balances = amounts.unionByName(_amounts(after, 1)).groupBy("account_id").agg(
        F.sum("balance").cast(MONEY).alias("balance"), F.sum("entries").alias("entries"))
    version, n = warehouse.write_version(BALANCES, balances)
    merged = plan_merge(warehouse, ENTRIES, rows)
    warehouse.publish_many([(BALANCES, version, n, None), *([merged] if merged else [])])


def start_balance_stream(spark: SparkSession, source_path: str, schema: StructType, warehouse: Warehouse, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the balances as ledger files arrive under ``source_path``. Its progress is kept in the warehouse."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_path))

    def update(batch: DataFrame, batch_id: int) -> None:
        update_balances(warehouse, batch.select("rid", "bindrid", "money", "enabled", "changed", "load_id"))
        warehouse.retire()

    writer = stream.writeStream.option("checkpointLocation", warehouse.progress_path(BALANCES)).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
