from threading import Barrier

import pytest

from gridshare.session import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    both_started = Barrier(2, timeout=30)

    def count_rows(num_rows):
        both_started.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(2)) == [
        3,
        2,
    ]


def test_steps_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.scheduler.pool")
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_exception_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
