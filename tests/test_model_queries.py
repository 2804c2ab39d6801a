"""Tests that run each model-training query by name and validate its output."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rarefold.plans.definitions import library_queries
from tests.support import roc_auc


def parametrize_queries(*names):
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def training(spark, data_dir, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        return library_queries()[name](spark, data_dir).toPandas()

    tests = (test for test in request.session.items if "training" in test.fixturenames)
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(training, name):
    return training[name].result()


@parametrize_queries("credit_portfolio_scoring")
def test_saved_boosted_model_ranks_held_out_borrowers(result):
    test_pdf = result[result.is_test]
    assert result.borrower_id.is_unique and len(test_pdf) == math.ceil(
        3 * len(result) / 10
    )
    assert roc_auc(test_pdf.defaulted, test_pdf.score) > 0.65
    assert (result.flagged == (result.score > 0.76)).all()


@parametrize_queries("credit_forest_decisions")
def test_full_forest_flags_small_high_risk_segment(result):
    train_pdf = result[~result.is_test]
    test_pdf = result[result.is_test]
    assert roc_auc(train_pdf.defaulted, train_pdf.score) > 0.99
    assert roc_auc(test_pdf.defaulted, test_pdf.score) > 0.65
    assert (
        result.flagged == (result.score > 0.2)
    ).all() and 0.02 < test_pdf.flagged.mean() < 0.15
    assert test_pdf.defaulted[test_pdf.flagged].mean() > 3 * test_pdf.defaulted.mean()
