"""Counters over arriving rows, and the de-duplication of arriving encounters.

Input is a landing folder that receives Parquet files as rows arrive;
:func:`arrival_stream` reads it, a fixed number of files per micro-batch.  Each
job takes a stream and the folder of its output, processes everything that has
landed since its last run and returns its result over all rows so far.  The
stream's checkpoint, kept in that folder, lets a job go on where it stopped.

Counts of distinct values need all earlier rows, whenever a copy arrives, so the
counters append the few columns they need with the Parquet sink, which keeps the
rows of every micro-batch exactly once, and remove copies when they read.  No late
row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.calendar import month_start
from carepath.operators.keys import deal_out
from carepath.operators.telehealth import modifier_test, procedure_test
from carepath.plans.incremental import read_grown
from carepath.plans.loads import merge_encounters, merged_encounters
from carepath.rules import Rules


def arrival_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int = 1) -> DataFrame:
    """Read a landing folder of Parquet files as a stream, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder))


def _run(writer, out_dir: str) -> None:
    """Run a stream over everything available now, then stop."""
    writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def _kept(rows: DataFrame, out_dir: str, keys: list[str], *partitions: str) -> DataFrame:
    """Append a stream to the table ``out_dir/rows`` and return all rows so far, dealt out by ``keys``."""
    path = f"{out_dir}/rows"
    _run(rows.writeStream.format("parquet").option("path", path).partitionBy(*partitions), out_dir)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return deal_out(kept, kept.count(), *keys)


def telehealth_accounts(lines: DataFrame, rules: Rules, out_dir: str) -> DataFrame:
    """Accounts with telehealth charge lines.

    The stream's state holds, per account, whether any line passed each test and
    the earliest arrival of a passing line.  Every micro-batch publishes the
    added and changed accounts to ``out_dir/changes``; the latest change counts, so
    one that is published twice after a stop does no harm.
    """
    mod, proc = modifier_test(rules), procedure_test(rules)
    accounts = (lines.filter(F.col("account_id").isNotNull() & (mod | proc))
                .groupBy("account_id")
                .agg(F.bool_or(mod).alias("by_modifier"), F.bool_or(proc).alias("by_procedure"),
                     F.min("loaded_at").alias("first_seen_at")))
    changes = f"{out_dir}/changes"
    _run(accounts.writeStream.outputMode("update").foreachBatch(
        lambda rows, batch: rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(changes)), out_dir)
    published = read_grown(lines.sparkSession, changes, T.StructType([*accounts.schema, T.StructField("batch", T.LongType())]))
    return published.groupBy("account_id").agg(
        *[F.max_by(c, "batch").alias(c) for c in ("by_modifier", "by_procedure", "first_seen_at")])


def deduplicated_encounters(encounters: DataFrame, out_dir: str) -> DataFrame:
    """Every arriving encounter row once, with its earliest arrival, appended to ``out_dir/curated``."""
    curated = f"{out_dir}/curated"
    _run(encounters.writeStream.foreachBatch(lambda rows, _: merge_encounters(rows, curated)), out_dir)
    return merged_encounters(encounters.sparkSession, curated)


def _completed(rows: DataFrame, rules: Rules) -> DataFrame:
    return rows.filter(F.col("appt_status_code").isin(list(rules.completed_status)) & F.col("encounter_id").isNotNull())


def account_encounter_counts(encounters: DataFrame, rules: Rules, out_dir: str) -> DataFrame:
    """Distinct completed encounters per account and its latest arrival."""
    rows = _completed(encounters, rules).filter(F.col("account_id").isNotNull())
    return _kept(rows.select("account_id", "encounter_id", "loaded_at"), out_dir, ["account_id"]).groupBy("account_id").agg(
        F.count_distinct("encounter_id").alias("encounters"), F.max("loaded_at").alias("last_loaded_at"))


def _late(since: str, days: int):
    return F.col("loaded_at") > F.col(since).cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))


def monthly_volume(encounters: DataFrame, rules: Rules, out_dir: str, late_after_days: int = 30) -> DataFrame:
    """Distinct on-time completed encounters per department and month, and late rows.

    A row is on time when it arrives within ``late_after_days`` of the
    admission.  Late rows are kept whole in a part of the table of their own,
    ``out_dir/rows/late=true``; other rows keep only what is counted.
    """
    counted = ["dept_id", "month", "encounter_id"]
    rows = _completed(encounters, rules).filter(F.col("admit_ts").isNotNull()).withColumns(
        {"month": month_start(F.col("admit_ts")), "late": _late("admit_ts", late_after_days)})
    # Tasks sort their rows by part before they write them, so short rows save memory.
    rows = rows.withColumns({c: F.when(F.col("late"), F.col(c)) for c in rows.columns if c not in (*counted, "late")})
    # A month of a large department has too many encounters for one task, so these are told apart first.
    per_encounter = _kept(rows, out_dir, counted, "late").groupBy(*counted).agg(
        F.bool_or(~F.col("late")).alias("on_time"), F.count_if("late").alias("late_rows"))
    return per_encounter.groupBy("dept_id", "month").agg(
        F.count_if("on_time").alias("encounters"), F.sum("late_rows").alias("late_rows"))


def daily_charges(lines: DataFrame, out_dir: str, late_after_days: int = 30) -> DataFrame:
    """Lines, amount and late lines per service date, each transaction counted once."""
    rows = lines.select("tx_id", "service_date", "charge_amount", _late("service_date", late_after_days).alias("late"))
    return _kept(rows, out_dir, ["tx_id"]).dropDuplicates(["tx_id"]).groupBy("service_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("charge_amount").alias("amount"), F.count_if("late").alias("late_lines"))
