"""Fault injection helpers that simulate job crashes and executor loss."""

from itertools import count


class Stopped(RuntimeError):
    """Raised to simulate an application crash."""


def crash_on_nth_call(monkeypatch, target, name, n, when=lambda *args, **kwargs: True):
    """Patch `target.name` so that the `n`th call satisfying `when` raises `Stopped` instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs) and next(call_counter) == n:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as if every executor had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
