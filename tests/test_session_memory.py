"""Tests for driver memory management during long-running jobs."""

import threading

from rarefold.runtime import session


def test_native_memory_is_trimmed_while_jobs_run(spark, monkeypatch):
    original_trim = session.trim_native_memory
    trim_called = threading.Event()

    def trim_and_notify(spark_session):
        original_trim(spark_session)
        trim_called.set()

    monkeypatch.setattr(session, "trim_native_memory", trim_and_notify)
    assert session.run_concurrently(spark, {"job": lambda: trim_called.wait(30)}) == {
        "job": True
    }
