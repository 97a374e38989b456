"""Classifiers that predict scam risk and category from the payments an address receives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    log,
    log1p,
    rtrim,
    stddev_pop,
    when,
)

from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide, to_coins
from tallychain.functions.dates import utc_day
from tallychain.models.evaluation import (
    ModelResult,
    order_deterministically,
    is_held_out,
    log_model_result,
)
from tallychain.operators.joins import join_small_lookup
from tallychain.sources.views import get_scam_addresses, explode_transfer_legs
from tallychain.storage.scratch import materialize

CATEGORIES = ("Phishing", "Scamming", "Fake ICO")

_RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 7,
    "minInstancesPerNode": 5,
    "seed": 0,
}


def recipient_features(
    transfers: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Compute ``features`` for each recipient ``address``, optionally only those in ``among``.

    The features target typical scam payment patterns. Compromised wallets are drained of their exact
    balance at a high gas price, giveaway scams receive small round amounts and fake ICOs large ones.
    All of them receive bursts of payments from one-time senders and rarely spend.
    """
    transfer_features = materialize(
        transfers.select(
            "from_address",
            "to_address",
            "block_timestamp",
            utc_day("block_timestamp").alias("day"),
            to_coins("value").alias("coins"),
            length(rtrim(col("value").cast("string"), lit("0"))).alias("digits"),
            log("gas").alias("log_gas"),
            log("gas_price").alias("log_price"),
            log1p("nonce").alias("log_nonce"),
        )
    )
    # Small enough to broadcast: one row per calendar day.
    daily_prices = broadcast(
        transfer_features.groupBy("day").agg(avg("log_price").alias("going_price"))
    )
    legs = explode_transfer_legs(transfer_features)
    if among is not None:
        legs = join_small_lookup(legs, among, ["address"], "left_semi")
    return (
        legs.join(daily_prices, "day")
        .groupBy("address")
        .agg(
            bool_or("incoming").alias("is_paid"), _traffic_features().alias("features")
        )
        .filter("is_paid")
        .drop("is_paid")
    )


def _traffic_features() -> Column:
    """Aggregate an address's transfer legs into a feature array of doubles, with 0 for nulls."""
    premium = col("log_price") - col("going_price")
    timestamp = col("block_timestamp")
    log_coins = log("coins")

    def when_incoming(value: Column) -> Column:
        return when(col("incoming"), value)

    def when_outgoing(value: Column) -> Column:
        return when(~col("incoming"), value)

    incoming_count = count_if("incoming")
    features = [
        incoming_count,
        count_if(~col("incoming")),
        safe_divide(count_distinct(when_incoming(col("counterparty"))), incoming_count),
        safe_divide(
            F.sum(when_outgoing(col("coins"))), F.sum(when_incoming(col("coins")))
        ),
        F.min(when_incoming(timestamp)),
        F.max(when_incoming(timestamp)) - F.min(when_incoming(timestamp)),
        F.min(when_outgoing(timestamp)) - F.min(when_incoming(timestamp)),
        stddev_pop(when_incoming(log_coins)),
        avg(when_incoming(col("log_gas"))),
        avg(when_incoming(col("log_nonce"))),
        *(
            agg_func(when_incoming(value))
            for value in (log_coins, col("digits"), premium)
            for agg_func in (F.min, avg, F.max)
        ),
    ]
    return array(*(coalesce_zero(as_double(feature)) for feature in features))


def score_scam_risk(transfers: DataFrame, scams: DataFrame) -> ModelResult:
    """Score each held-out recipient from 0 to 1 by how closely its payments match reported scams.

    The report contains the area under the ROC curve on the held-out set.
    """
    scam_addresses = get_scam_addresses(scams).withColumn("label", lit(1))
    examples = recipient_features(transfers).join(scam_addresses, "address", "left")
    predictions = _predict_held_out(examples.fillna({"label": 0}), class_count=2)
    scored = materialize(
        predictions.select("address", "label", get("chances", 1).alias("score"))
    )
    return log_model_result(
        "scam likeness",
        scored.select("address", (col("label") == 1).alias("is_scam"), "score"),
        area_under_roc=BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scored
        ),
    )


def predict_scam_categories(transfers: DataFrame, scams: DataFrame) -> ModelResult:
    """Predict the category of each held-out recipient reported under exactly one category.

    The report contains the balanced accuracy (mean per-category recall).
    """
    categories = lit(list(CATEGORIES))
    labels = (
        scams.filter(col("category").isin(*CATEGORIES))
        .select(
            "address", (array_position(categories, col("category")) - 1).alias("label")
        )
        .groupBy("address")
        .agg(F.min("label").alias("label"), F.max("label").alias("last_label"))
        .filter(col("label") == col("last_label"))
    )
    examples = recipient_features(transfers, among=labels).join(labels, "address")
    predicted_label = array_position("chances", array_max("chances")) - 1
    predictions = materialize(
        _predict_held_out(examples, len(CATEGORIES)).select(
            "address",
            get(categories, col("label").cast("int")).alias("category"),
            get(categories, predicted_label.cast("int")).alias("predicted_category"),
        )
    )
    is_correct = as_double(col("category") == col("predicted_category"))
    recalls = predictions.groupBy("category").agg(avg(is_correct).alias("recall"))
    return log_model_result(
        "scam category",
        predictions,
        balanced_accuracy=recalls.select(avg("recall")).first()[0],
    )


def _predict_held_out(examples: DataFrame, class_count: int) -> DataFrame:
    """Train a random forest and return the held-out rows with class probabilities as ``chances``.

    Class weights are balanced. With fewer than two training classes, probabilities are uniform.
    """
    examples = materialize(examples).withColumn(
        "features", array_to_vector(col("features"))
    )
    train_df, test_df = (
        examples.filter(is_held_out("address") == is_test) for is_test in (False, True)
    )
    class_sizes = dict(train_df.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return test_df.withColumn(
            "chances", array_repeat(lit(1 / class_count), class_count)
        )
    max_size = max(class_sizes.values())
    class_weight = coalesce(
        *(
            when(col("label") == label, max_size / size)
            for label, size in class_sizes.items()
        )
    )
    model = RandomForestClassifier(weightCol="weight", **_RANDOM_FOREST_PARAMS).fit(
        order_deterministically(train_df.withColumn("weight", class_weight), "address")
    )
    return model.transform(test_df).withColumn(
        "chances", vector_to_array(col("probability"))
    )
