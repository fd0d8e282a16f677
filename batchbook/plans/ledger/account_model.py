"""Predict a line's account with a model trained on the ledger.

The model is count-based naive Bayes, so training is a few aggregations and inference a few joins.
Within a *context* (company, party type and debit/credit side), an account's score is

    (the party's line count on the account + pseudo-counts from the prior over all parties)
    * (the likelihood of the amount given the account).

Among the accounts that a party has never used, only the one with the highest prior score can be
predicted, so a line is never scored against the whole chart of accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
)

from batchbook.functions.amounts import net_amount, zero_if_null
from batchbook.operators.joins import HotKeys, lookup
from batchbook.plans.ledger.balances import get_active_postings
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

CONTEXT_KEY = ("company", "party_type", "is_debit")
FEATURE_COLUMNS = (*CONTEXT_KEY, "party", "band")

# Amounts are binned on a log scale; the last bin holds the largest storable amount.
BINS_PER_LOG_UNIT = 3
MAX_AMOUNT_BIN = 86

# The weight of the prior, in lines, relative to a party's own history, and the weight of a
# line posted to the opposite side (debit or credit) of the same account.
PRIOR_WEIGHT = 2.0
OPPOSITE_SIDE_WEIGHT = 0.5


def _add_features(lines: DataFrame) -> DataFrame:
    amount_bin = F.round(log1p(F.abs(net_amount())) * BINS_PER_LOG_UNIT).cast("int")
    return lines.withColumns({"is_debit": net_amount() > 0, "band": amount_bin})


def _amount_likelihood() -> Column:
    """Return the account's Gaussian likelihood of the amount bin, with a floor for outliers."""
    z_score = (col("band") - col("mean_band")) / col("band_spread")
    return exp(-z_score * z_score / 2) / col("band_spread") + 1e-6


def _argmax_account(score: Column) -> Column:
    """Aggregate to a struct of the top-scoring ``account`` and its negated score as ``loss``."""
    return F.min(struct((-F.round(score, 12)).alias("loss"), "account"))


def _build_account_profiles(training_stats: DataFrame) -> DataFrame:
    """Compute each account's share of lines and Gaussian amount parameters per context."""
    n_lines = F.sum("n_lines")
    mean = F.sum("band_sum") / n_lines
    sum_sq_dev = F.sum("band_squares") - n_lines * mean * mean
    profiles = training_stats.groupBy(*CONTEXT_KEY, "account").agg(
        n_lines.alias("n_account"),
        mean.alias("mean_band"),
        sqrt((sum_sq_dev + 10 * BINS_PER_LOG_UNIT**2) / (n_lines + 9)).alias(
            "band_spread"
        ),
    )
    context_counts = training_stats.groupBy(*CONTEXT_KEY).agg(
        n_lines.alias("n_setting")
    )
    profiles = lookup(profiles, context_counts, CONTEXT_KEY, match_nulls=True)
    return profiles.withColumn("share", col("n_account") / col("n_setting"))


def _compute_party_stats(training_stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile and weighted line count (``n_own``) per context, party and account."""
    key = [*CONTEXT_KEY, "account"]
    observed = lookup(
        training_stats, profiles.select(*key, "n_account"), key, match_nulls=True
    )
    both_sides = observed.withColumnsRenamed(
        {"is_debit": "was_debit", "n_account": "n_there"}
    ).withColumn("is_debit", explode(lit([True, False])))
    side_ratio = least(col("n_account") / col("n_there"), lit(1.0))
    weight = when(col("is_debit") == col("was_debit"), 1.0).otherwise(
        OPPOSITE_SIDE_WEIGHT * side_ratio
    )
    return (
        lookup(both_sides, profiles, key, "inner", match_nulls=True)
        .groupBy(*key, "party", "share", "mean_band", "band_spread")
        .agg(F.sum(col("n_lines") * weight).alias("n_own"))
    )


def suggest_accounts(training: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``suggested_account`` and ``confidence`` to the lines whose company has training rows."""
    training_stats = materialize(
        _add_features(training)
        .groupBy(*CONTEXT_KEY, "party", "account")
        .agg(
            count("*").alias("n_lines"),
            F.sum("band").alias("band_sum"),
            F.sum(col("band") * col("band")).alias("band_squares"),
        )
    )
    profiles = materialize(_build_account_profiles(training_stats))
    prior_score = PRIOR_WEIGHT * col("share") * _amount_likelihood()
    party_score = col("n_own") * _amount_likelihood()

    prior_predictions = (
        profiles.withColumn("band", explode(sequence(lit(0), lit(MAX_AMOUNT_BIN))))
        .groupBy(*CONTEXT_KEY, "band")
        .agg(
            _argmax_account(prior_score).alias("general"),
            F.sum(prior_score).alias("general_total"),
        )
    )
    features = _add_features(lines).select(*FEATURE_COLUMNS).distinct()
    party_predictions = (
        lookup(
            features,
            _compute_party_stats(training_stats, profiles),
            [*CONTEXT_KEY, "party"],
            "inner",
            True,
        )
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            _argmax_account(party_score + prior_score).alias("own"),
            F.sum(party_score).alias("own_total"),
        )
    )
    company_fallbacks = profiles.groupBy("company").agg(
        _argmax_account(col("n_account").cast("double")).alias("commonest"),
        F.sum("n_account").alias("n_company"),
    )

    prediction = coalesce(least("own", "general"), "commonest")
    total_score = coalesce(
        zero_if_null("own_total") + col("general_total"), "n_company"
    )
    scored = _add_features(lines)
    for table, key, how in (
        (company_fallbacks, ["company"], "inner"),
        (prior_predictions, [*CONTEXT_KEY, "band"], "left"),
        (party_predictions, FEATURE_COLUMNS, "left"),
    ):
        hot_keys = HotKeys(_add_features(lines), key, ["debit", "credit"])
        scored = lookup(scored, table, key, how, match_nulls=True, hot=hot_keys)
    return scored.select(
        *lines.columns,
        prediction["account"].alias("suggested_account"),
        least(F.round(-prediction["loss"] / total_score, 6), lit(1.0)).alias(
            "confidence"
        ),
    )


def account_suggestion(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on ledger rows created before ``train_before`` and suggest accounts for the rest."""
    ledger = get_active_postings(Tables(spark, data_dir))
    is_training = to_date("creation") < train_before
    suggestions = suggest_accounts(
        ledger.where(is_training), ledger.where(~is_training)
    )
    return suggestions.select("entry_id", "account", "suggested_account", "confidence")
