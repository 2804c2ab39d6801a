"""Load and clean borrower data.

Anomalous values are predictive of default, so they are flagged and repaired without dropping rows.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.operators import cleaning
from rarefold.operators.quantiles import medians
from rarefold.runtime.reporting import log_summary
from rarefold.sources.catalog import LoadResult, load_table
from rarefold.sources.csv_files import scan_csv
from rarefold.sources.tables import SCHEMAS

LATE_COUNTS = ("late_30", "late_60", "late_90")
# Sentinel values in the late-payment columns; these are not real counts.
LATE_CODES = (96, 98)
# Above these caps the default rate stops rising, so larger values are noise.
UTILIZATION_CAP = 13
DEBT_RATIO_CAP = 3
MEDIAN_IMPUTED_COLUMNS = ("income", "debt_ratio", "age")


def load_borrowers(
    spark: SparkSession, input_dir: str, table: str, location: str | None = None
) -> LoadResult:
    """Overwrite `table` with borrowers from CSV files whose unnamed first column is the ID."""
    csv_rows = scan_csv(spark, input_dir, SCHEMAS["borrowers"], id_col="borrower_id")
    return load_table(csv_rows, table, location)


def has_no_income() -> Column:
    """Match borrowers with null or zero income, whose `debt_ratio` holds an amount, not a ratio."""
    return F.col("income").isNull() | (F.col("income") == 0)


class BorrowerCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that cleans borrowers using fitted statistics and is saved with the model."""

    maxima = Param(
        Params._dummy(), "maxima", "the largest real value of each late count"
    )
    medians = Param(
        Params._dummy(), "medians", "the value that fills the gaps of each column"
    )

    @classmethod
    def learn(cls, borrowers_df: DataFrame) -> BorrowerCleaner:
        """Fit the cleaner on `borrowers_df`; medians are computed after values are repaired."""
        maxima = cleaning.max_excluding_sentinels(borrowers_df, LATE_COUNTS, LATE_CODES)
        fill_values = medians(
            _flag_and_repair(borrowers_df, maxima), MEDIAN_IMPUTED_COLUMNS
        )
        return cls()._set(maxima=maxima, medians=fill_values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        repaired_df = _flag_and_repair(dataset, self.getOrDefault(self.maxima))
        imputed_df = cleaning.fill_numeric_nulls(
            repaired_df, self.getOrDefault(self.medians)
        )
        return imputed_df.fillna(0, "dependents")


def clean_borrowers(
    borrowers_df: DataFrame, cleaner: BorrowerCleaner | None = None
) -> DataFrame:
    """Clean the borrowers and audit the result, fitting a cleaner on the input if none is given."""
    cleaned_df = (cleaner or BorrowerCleaner.learn(borrowers_df)).transform(
        borrowers_df
    )
    (audit,) = log_summary(
        "Cleaning audit", cleaning.cleaning_audit(borrowers_df, cleaned_df, LATE_COUNTS)
    )
    if audit.rows_after != audit.rows_before:
        raise RuntimeError(
            f"Cleaning turned {audit.rows_before} rows into {audit.rows_after}"
        )
    return cleaned_df


def _flag_and_repair(
    borrowers_df: DataFrame, maxima: dict[str, int | None]
) -> DataFrame:
    return (
        borrowers_df.transform(
            cleaning.flag_sentinels, "late_90", LATE_CODES, "late_sentinel"
        )
        .transform(cleaning.flag_missing, ["income", "dependents"])
        .transform(cleaning.replace_sentinels, LATE_CODES, maxima)
        .transform(cleaning.nullify, "age", [0])
        .transform(cleaning.clip, "utilization", UTILIZATION_CAP)
        .transform(cleaning.split_mixed, "debt_ratio", has_no_income(), "debt_amount")
        .transform(cleaning.clip, "debt_ratio", DEBT_RATIO_CAP)
    )
