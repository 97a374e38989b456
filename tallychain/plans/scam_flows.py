"""Victims, active periods and outflows of reported scams.

Scam reports are deduplicated here, so each transfer counts once per scam.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc

from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide
from tallychain.functions.dates import utc_day
from tallychain.functions.text import url_host
from tallychain.graph.components import connected_components
from tallychain.operators.joins import join_small_lookup, skew_join
from tallychain.operators.ranking import first_per_key
from tallychain.operators.scans import overall, running, add_running_aggregates
from tallychain.plans.totals import filter_by_recipients, value_by_recipient
from tallychain.sources.views import get_scam_addresses, get_scam_address_pairs
from tallychain.storage.scratch import materialize


def payments_by_scam(payments: DataFrame, scams: DataFrame) -> DataFrame:
    """Return one row per payment and ``scam_id`` that lists its recipient."""
    scam_addresses = get_scam_address_pairs(scams).withColumnRenamed(
        "address", "to_address"
    )
    return join_small_lookup(payments, scam_addresses, ["to_address"])


def scam_lifetimes(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """Return each scam's active period, payer count, peak day and when it reached half its total."""
    payments = materialize(
        payments_by_scam(transfers, scams).select(
            "scam_id", "from_address", "block_timestamp", "value"
        )
    )
    summary = payments.groupBy("scam_id").agg(
        count("*").alias("payment_count"),
        count_distinct("from_address").alias("payer_count"),
        as_double(F.sum("value")).alias("total_value"),
        *_active_period_aggregates(),
    )
    totals_by_second = payments.groupBy("scam_id", "block_timestamp").agg(
        F.sum("value").alias("value")
    )
    half_value_times = (
        add_running_aggregates(
            totals_by_second,
            ["scam_id"],
            ["block_timestamp"],
            so_far=running(F.sum, "value"),
            total=overall(F.sum, "value"),
        )
        .filter(col("so_far") >= col("total") - col("so_far"))
        .groupBy("scam_id")
        .agg(F.min("block_timestamp").alias("half_time"))
    )
    totals_by_day = payments.groupBy(
        "scam_id", utc_day("block_timestamp").alias("peak_day")
    ).agg(F.sum("value").alias("value"))
    peak_days = first_per_key(
        totals_by_day, ["scam_id"], [desc("value"), "peak_day"]
    ).drop("value")
    return summary.join(half_value_times, "scam_id").join(peak_days, "scam_id")


def scam_repeat_victims(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """Find non-scam senders that paid two or more scam addresses, with their total losses."""
    losses = materialize(
        filter_by_recipients(transfers, scams)
        .groupBy("from_address", "to_address")
        .agg(
            count("*").alias("payments"),
            F.sum("value").alias("value"),
            *_active_period_aggregates(),
        )
        .join(get_scam_addresses(scams, "from_address"), "from_address", "left_anti")
    )
    scam_counts = (
        payments_by_scam(losses, scams)
        .groupBy("from_address")
        .agg(count_distinct("scam_id").alias("scam_count"))
    )
    return (
        losses.groupBy("from_address")
        .agg(
            count("*").alias("address_count"),
            F.sum("payments").alias("payment_count"),
            as_double(F.sum("value")).alias("total_value"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .filter(col("address_count") > 1)
        .join(scam_counts, "from_address")
        .select(
            "from_address",
            "address_count",
            "scam_count",
            "payment_count",
            "total_value",
            "first_time",
            "last_time",
        )
    )


def scam_cash_out(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """Aggregate each scam's outflows by external destination, and count scams per destination."""
    scam_addresses = get_scam_address_pairs(scams)
    senders = scam_addresses.withColumnRenamed("address", "from_address")
    outflows = materialize(
        join_small_lookup(transfers, senders, ["from_address"])
        .groupBy("scam_id", col("to_address").alias("address"))
        .agg(
            count("*").alias("transfer_count"),
            F.sum("value").alias("value"),
            F.min("block_timestamp").alias("first_time"),
        )
        .join(scam_addresses, ["scam_id", "address"], "left_anti")
    )
    scam_totals = outflows.groupBy("scam_id").agg(F.sum("value").alias("scam_total"))
    return skew_join(outflows, scam_totals, ["scam_id"]).select(
        "scam_id",
        col("address").alias("destination"),
        "transfer_count",
        as_double("value").alias("total_value"),
        "first_time",
        safe_divide("value", "scam_total").alias("share"),
        # A destination has at most one row per listed scam.
        count("*").over(Window.partitionBy("address")).alias("scams_served"),
    )


def scam_campaigns(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """Cluster scams into campaigns by shared addresses and hosts, and sum the value received.

    The campaign ID is its minimum ``scam_id``. Each address counts once, however many scams list it.
    """
    indicators = (
        scams.select("scam_id", "address", url_host("url").alias("host"))
        .unpivot("scam_id", ["address", "host"], "kind", "mark")
        .filter(col("mark") != "")
    )
    # Link each scam to the minimum scam_id with the same indicator to avoid building all pairs.
    min_scam_ids = indicators.groupBy("kind", "mark").agg(F.min("scam_id").alias("dst"))
    edges = skew_join(indicators, min_scam_ids, ["kind", "mark"]).select(
        col("scam_id").alias("src"), "dst"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "scam_id")
    members = materialize(
        scams.select("scam_id")
        .distinct()
        .join(components, "scam_id", "left")
        .select("scam_id", coalesce("component", "scam_id").alias("campaign_id"))
    )
    scam_counts = members.groupBy("campaign_id").agg(count("*").alias("scam_count"))
    campaign_totals = (
        get_scam_address_pairs(scams)
        .join(members, "scam_id")
        .select("campaign_id", "address")
        .distinct()
        .join(
            value_by_recipient(filter_by_recipients(transfers, scams)),
            "address",
            "left",
        )
        .groupBy("campaign_id")
        .agg(count("*").alias("address_count"), F.sum("total_value").alias("value"))
    )
    return members.join(
        scam_counts.join(campaign_totals, "campaign_id", "left"), "campaign_id"
    ).select(
        "scam_id",
        "campaign_id",
        "scam_count",
        coalesce_zero("address_count").alias("address_count"),
        as_double(coalesce_zero("value")).alias("campaign_value"),
    )


def _active_period_aggregates() -> tuple[Column, Column]:
    timestamp = col("block_timestamp")
    return F.min(timestamp).alias("first_time"), F.max(timestamp).alias("last_time")
