"""The shared session and data. TEST_DATA_DIR names the folder that holds sf0.001 and sf0.01."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rarefold.runtime.session import build_session
from rarefold.sources.tables import SCHEMAS
from tests.support import settings

NON_NULL_COLUMNS = {
    *("step", "defaulted", "model_name", "is_event", "score"),
    *("fetched_at", "delivered_at", "status_code", "url", "rocket_name", "pad_name"),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tables are tiny, so the JVM's optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as if every table were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Test tables with extra nulls, duplicate payments, and a hot account in a third of payments."""
    out_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)

    def inject_value(table, col_name, fraction, value):
        mask = pa.array(rng.random(len(table)) < fraction)
        values = pc.if_else(
            mask, pa.scalar(value, table[col_name].type), table[col_name]
        )
        return table.set_column(table.column_names.index(col_name), col_name, values)

    for name in SCHEMAS:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        if name == "wallet_txns":
            # Duplicates must be identical, so deduplicate now and add them after injecting values.
            table = table.take(np.unique(table["txn_id"], return_index=True)[1])
        for column in table.column_names[1:]:
            if column not in NON_NULL_COLUMNS:
                table = inject_value(table, column, 0.02, None)
        if name == "wallet_txns":
            table = inject_value(table, "name_orig", 1 / 3, "C1")
            table = inject_value(table, "name_dest", 0.01, "C1")
            table = pa.concat_tables(
                [table, table.take(rng.integers(len(table), size=900))]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
