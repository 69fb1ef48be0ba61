"""Queries that model member preferences and predict purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.operators import choice_model, recommendations
from shelfsmith.plans.history import OfferPlan
from shelfsmith.sources.warehouse import Warehouse

# Start date and fiscal week of the prediction period.
PLANNING_DAY = date(2017, 11, 1)
PLANNING_WEEK = 201740


def _load_choice_data(spark: SparkSession, folder: str) -> choice_model.ChoiceData:
    plan = OfferPlan(Warehouse(spark, folder))
    return choice_model.ChoiceData.of(
        plan.tagged, plan.tags, plan.options, plan.warehouse["product_attrs"]
    )


def recommend_member_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend each member's ten most likely next purchases, based on similar members and their own preferences."""
    return recommendations.recommend_products(
        Warehouse(spark, folder)["pos_lines"], PLANNING_DAY
    )


def range_aware_choice_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict weekly demand per store and product after swapping each shelf's weakest product for a better one."""
    data = _load_choice_data(spark, folder)
    train_data = data.before(PLANNING_WEEK)
    model = choice_model.fit_choice_model(train_data.choices, train_data.options)
    return choice_model.predict_demand(
        model,
        train_data,
        choice_model.propose_product_swaps(model, data, PLANNING_WEEK),
    )


def choice_model_holdout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a choice model on earlier weeks and compute its log loss per division on the later holdout weeks."""
    data = _load_choice_data(spark, folder)
    is_train_week = F.col("fiscal_week") < PLANNING_WEEK
    model = choice_model.fit_choice_model(
        data.choices.filter(is_train_week), data.options
    )
    return choice_model.compute_choice_log_loss(
        model, data.choices.filter(~is_train_week), data.options
    )
