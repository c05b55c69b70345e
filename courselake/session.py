"""Spark session creation for the CLI, and helpers for session configuration."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

Built = TypeVar("Built")

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(app_name: str = "courselake") -> SparkSession:
    """Create a session for unattended jobs. ``spark-submit`` sets the cluster and its sizing."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


def once_per_jvm(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column builder per JVM; columns are slow to build and valid only in their JVM."""
    memoized = cache(lambda gateway, *args: builder(*args))

    @wraps(builder)
    def wrapper(*args: Hashable) -> Built:
        return memoized(SparkContext._gateway, *args)

    return wrapper


def get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the session's ``SQLConf``, which applies defaults and parses sizes into bytes."""
    return spark._jsparkSession.sessionState().conf()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
