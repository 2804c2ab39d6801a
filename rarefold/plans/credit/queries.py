"""Queries on borrower data. Jobs run from here write their output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.operators import outliers
from rarefold.operators.cleaning import cleaning_audit, clip
from rarefold.operators.encoding import ClassBalance
from rarefold.operators.frequencies import crosstab, value_counts
from rarefold.operators.histograms import histogram
from rarefold.operators.profile import box_stats
from rarefold.operators.rates import class_means
from rarefold.operators.shape import cast_columns
from rarefold.plans.credit import cleaning, models
from rarefold.runtime.scratch import create_scratch_folder
from rarefold.sources.tables import read_table

LABEL = "defaulted"
# Thresholds at which each credit variable is considered implausible.
OUTLIER_CUTOFFS = {
    "utilization": 4,
    "late_30": 24,
    "debt_ratio": 2,
    "income": 20_000,
    "late_90": 10,
    "property_loans": 10,
    "late_60": 15,
}
# Thresholds for analyzing the two long-tailed variables.
TAIL_CUTOFFS = {"debt_ratio": (1, 100, 1000), "utilization": (1, 2, 5, 13, 100, 1000)}
# Utilization band edges; the last is effectively unbounded.
UTILIZATION_EDGES = (0, 1, 2, 5, 13, 1_000_000_000)
# Upper clipping bounds for the debt amount and debt ratio histograms.
DEBT_AMOUNT_PLOT_CAP = 10_000
DEBT_RATIO_PLOT_CAP = 5


def borrower_row_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each record, ignoring the borrower ID, to detect duplicates."""
    records_df = _read_borrowers(spark, data_dir).drop("borrower_id")
    return value_counts(records_df, records_df.columns, "copies")


def borrower_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature means for defaulters and non-defaulters."""
    borrowers_df = _read_borrowers(spark, data_dir)
    return class_means(
        borrowers_df, LABEL, borrowers_df.drop("borrower_id", LABEL).columns
    )


def borrower_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each outlier-prone variable by default status."""
    return box_stats(_read_borrowers(spark, data_dir), list(OUTLIER_CUTOFFS), [LABEL])


def borrower_anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of implausibly large values for each credit variable."""
    return outliers.anomaly_share(_read_borrowers(spark, data_dir), OUTLIER_CUTOFFS)


def borrower_outlier_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether outliers have a higher default rate; if so, dropping them loses signal."""
    return outliers.outlier_lift(
        _read_borrowers(spark, data_dir), OUTLIER_CUTOFFS, LABEL
    )


def borrower_tail_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates at increasing cutoffs of two long-tailed variables to help set caps."""
    tail_lift_df = outliers.tail_lift(
        _read_borrowers(spark, data_dir), TAIL_CUTOFFS, LABEL
    )
    return tail_lift_df.withColumnRenamed("rate", "default_rate")


def utilization_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per credit utilization band alongside the overall rate."""
    borrowers_df = _read_borrowers(spark, data_dir)
    bands_df = outliers.band_rates(
        borrowers_df, "utilization", UTILIZATION_EDGES, LABEL
    )
    bands_df = cast_columns(bands_df, "long", ["band_low", "band_high"])
    return bands_df.withColumnRenamed("rate", "default_rate")


def borrower_flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether sentinel or missing values predict default and warrant an indicator column."""
    flags = {
        "late_sentinel": F.col("late_90").isin(*cleaning.LATE_CODES),
        "income_missing": F.col("income").isNull(),
        "dependents_missing": F.col("dependents").isNull(),
    }
    return outliers.flag_lift(_read_borrowers(spark, data_dir), flags, LABEL)


def debt_income_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate debt ratios above 1 against null or zero income."""
    flags_df = _read_borrowers(spark, data_dir).select(
        (F.col("debt_ratio") > 1).alias("suspect"),
        cleaning.has_no_income().alias("no_income"),
    )
    return crosstab(flags_df, "suspect", "no_income")


def debt_ratio_histograms(
    spark: SparkSession, data_dir: str, bins: int = 60
) -> DataFrame:
    """Return `debt_ratio` histograms with and without income, showing it mixes ratios and amounts."""
    borrowers_df = _read_borrowers(spark, data_dir).withColumn(
        "no_income", cleaning.has_no_income()
    )
    cap = F.when(F.col("no_income"), DEBT_AMOUNT_PLOT_CAP).otherwise(
        DEBT_RATIO_PLOT_CAP
    )
    histogram_df = histogram(
        clip(borrowers_df, "debt_ratio", cap), ["debt_ratio"], bins, ["no_income"]
    )
    return histogram_df.drop("column_name", "fraction", "density")


def credit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all borrowers: flag and impute sentinels and nulls, cap outliers and split the debt column."""
    return cleaning.clean_borrowers(_read_borrowers(spark, data_dir))


def credit_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, remaining nulls, late-payment maxima and new columns after cleaning."""
    borrowers_df = _read_borrowers(spark, data_dir)
    cleaned_df = cleaning.BorrowerCleaner.learn(borrowers_df).transform(borrowers_df)
    return cleaning_audit(borrowers_df, cleaned_df, cleaning.LATE_COUNTS)


def borrower_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's balanced and ratio training weights for handling class imbalance."""
    borrowers_df = _read_borrowers(spark, data_dir)
    class_balance = ClassBalance.of(borrowers_df, LABEL)
    return borrowers_df.select(
        "borrower_id",
        LABEL,
        class_balance.balanced_weight().alias("balanced_weight"),
        class_balance.ratio_weight().alias("ratio_weight"),
    )


def credit_default_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both credit default models and return their test set metrics and best thresholds."""
    return models.run_default_study(
        _read_borrowers(spark, data_dir), create_scratch_folder(spark, "credit")
    )


def credit_portfolio_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted model, then reload it to score the raw portfolio."""
    borrowers_df = models.split_borrowers(_read_borrowers(spark, data_dir))
    model_dir = create_scratch_folder(spark, "credit-model")
    models.train_portfolio_model(borrowers_df, model_dir)
    scored_df = models.score_portfolio(borrowers_df, model_dir)
    return scored_df.select("borrower_id", LABEL, "is_test", "score", "flagged")


def credit_forest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the portfolio with the fully grown random forest and apply its operating threshold."""
    return models.train_and_score_forest(_read_borrowers(spark, data_dir))


def _read_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrowers")
