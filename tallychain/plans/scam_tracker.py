"""Status history and hosting reports that supplement the flat scam list with tracker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lit,
    struct,
    transform,
    when,
)

from tallychain.functions.amounts import as_double, coalesce_zero
from tallychain.functions.dates import MICROS_PER_SECOND, epoch_micros
from tallychain.functions.text import ascii_lower, distinct_non_empty_strings
from tallychain.operators.asof import asof_join
from tallychain.operators.joins import skew_join
from tallychain.operators.ranking import first_per_key
from tallychain.operators.scans import (
    group_size,
    row_number,
    preceding,
    add_running_aggregates,
)
from tallychain.plans.scam_flows import payments_by_scam
from tallychain.plans.totals import (
    aggregate_measure,
    filter_by_recipients,
    value_by_recipient,
)
from tallychain.sources.views import get_scam_address_pairs
from tallychain.storage.scratch import materialize


def scam_status_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each scam's status, numbered by ``version``.

    Each version is valid until the next begins; the current one has a null ``valid_to``. A scam's
    fetches with the same timestamp are deduplicated by keeping the highest ``fetch_id``.
    """
    observations = first_per_key(
        fetches.filter(col("status").isNotNull()),
        ["scam_id", "fetched_at"],
        [desc("fetch_id")],
    ).select("scam_id", "fetched_at", "status")
    status_changes = add_running_aggregates(
        observations,
        ["scam_id"],
        ["fetched_at"],
        before=preceding(F.max, struct("fetched_at", "status")),
        sighting=row_number(),
        sightings=group_size(),
    ).filter(~col("status").eqNullSafe(col("before.status")))
    next_change_index = coalesce("after.sighting", col("sightings") + 1)
    return add_running_aggregates(
        status_changes.drop("before"),
        ["scam_id"],
        [desc("fetched_at")],
        after=preceding(F.min, struct("fetched_at", "sighting")),
        from_last=row_number(),
        versions=group_size(),
    ).select(
        "scam_id",
        (col("versions") - col("from_last") + 1).cast("int").alias("version"),
        "status",
        col("fetched_at").alias("valid_from"),
        col("after.fetched_at").alias("valid_to"),
        (next_change_index - col("sighting")).alias("fetch_count"),
    )


def scam_payments_by_status(
    transfers: DataFrame, scams: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Aggregate payments by month and scam status as of payment time (null if not yet observed)."""
    payments = payments_by_scam(transfers, scams).withColumn(
        "micros", col("block_timestamp") * MICROS_PER_SECOND
    )
    statuses = fetches.filter(col("status").isNotNull()).select(
        "scam_id", epoch_micros("fetched_at").alias("micros"), "fetch_id", "status"
    )
    totals_by_second = aggregate_measure(
        payments, "value", "scam_id", "month", "micros"
    )
    return (
        asof_join(totals_by_second, statuses.distinct(), ["scam_id"], "micros")
        .groupBy("month", col("match.status").alias("status"))
        .agg(
            F.sum("tx_count").alias("payment_count"),
            as_double(F.sum("total_value")).alias("total_value"),
            count_distinct("scam_id").alias("scam_count"),
        )
    )


def scam_list_reconciliation(
    transfers: DataFrame, scams: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Label scam-address pairs by source: ``list``, ``feed`` (latest tracker record) or ``both``."""
    latest_records = first_per_key(
        fetches.filter(col("addresses").isNotNull()),
        ["scam_id"],
        [desc("fetched_at"), desc("fetch_id")],
    )
    feed_entries = latest_records.select(
        "scam_id",
        explode(distinct_non_empty_strings("addresses")).alias("address"),
        lit("feed"),
    )
    entries = materialize(
        get_scam_address_pairs(scams)
        .withColumn("source", lit("list"))
        .union(feed_entries)
        .groupBy("scam_id", "address")
        .agg(when(count("*") > 1, "both").otherwise(F.min("source")).alias("found_in"))
    )
    return _with_received_totals(entries, transfers).select(
        "scam_id",
        "address",
        "found_in",
        coalesce_zero("tx_count").alias("payment_count"),
        as_double(coalesce_zero("total_value")).alias("total_value"),
    )


def scam_value_by_nameserver(transfers: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count the scams and addresses ever linked to each name server, and sum the value received."""
    nameservers = distinct_non_empty_strings(
        transform("hosting.nameservers", lambda name: ascii_lower(name))
    )
    hosted_scams = materialize(
        fetches.select("scam_id", nameservers.alias("nameservers"), "addresses")
        .distinct()
        .withColumn("nameserver", explode("nameservers"))
        .select(
            "nameserver",
            "scam_id",
            explode_outer(distinct_non_empty_strings("addresses")).alias("address"),
        )
        .distinct()
    )
    scam_counts = hosted_scams.groupBy("nameserver").agg(
        count_distinct("scam_id").alias("scam_count")
    )
    nameserver_totals = (
        _with_received_totals(
            hosted_scams.select("nameserver", "address").distinct(), transfers
        )
        .groupBy("nameserver")
        .agg(
            count("address").alias("address_count"),
            coalesce_zero(F.sum("tx_count")).alias("payment_count"),
            as_double(coalesce_zero(F.sum("total_value"))).alias("total_value"),
        )
    )
    return scam_counts.join(nameserver_totals, "nameserver")


def _with_received_totals(addresses: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add the ``tx_count`` and ``total_value`` received by each ``address``, or null if unmatched."""
    return skew_join(
        addresses,
        value_by_recipient(filter_by_recipients(transfers, addresses)),
        ["address"],
        "left",
    )
