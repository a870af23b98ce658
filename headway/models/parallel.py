"""Parallel fitting of independent models."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_FITS = 4


def fit_in_parallel(
    spark: SparkSession, fit_fn: Callable, candidates: Iterable
) -> list:
    """Run ``fit_fn`` on each candidate concurrently, since one iterative fit leaves the cluster idle between steps."""
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), candidate)
            for candidate in candidates
        ]
        return [future.result() for future in futures]
