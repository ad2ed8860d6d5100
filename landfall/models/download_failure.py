"""Estimate the probability that a download fails from the history of its URL and host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import host
from landfall.operators.joins import lookup
from landfall.runtime.sizes import measure
from landfall.storage.versioned import read_saved_table, save_table

# Pseudo-counts: the number of attempts at which a host's or URL's own rate weighs as much as its prior.
_HOST_PRIOR_WEIGHT = 10
_URL_PRIOR_WEIGHT = 6
_DEFAULT_FAILURE_RATE = 0.5


@dataclass(frozen=True)
class FailureModel:
    """Attempt and failure counts per URL and per host, persisted as tables.

    A URL's failure rate is shrunk towards its host's rate, which is shrunk towards the overall
    rate, so the estimate relies on the most specific level that has data.
    """

    urls: DataFrame
    hosts: DataFrame

    @classmethod
    def fit(cls, attempts: DataFrame, path: str) -> "FailureModel":
        """Aggregate ``attempts`` (``url`` and a ``failed`` flag) and save the counts to ``path``."""
        urls = attempts.groupBy("url").agg(
            F.count("*").alias("url_attempts"),
            F.count_if("failed").alias("url_failures"),
        )
        urls = save_table(urls, f"{path}/urls")
        hosts = urls.groupBy(host("url").alias("host")).agg(
            F.sum("url_attempts").alias("host_attempts"),
            F.sum("url_failures").alias("host_failures"),
        )
        return cls(urls, save_table(hosts, f"{path}/hosts"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load the model that :meth:`fit` saved to ``path``."""
        return cls(
            read_saved_table(spark, f"{path}/urls"),
            read_saved_table(spark, f"{path}/hosts"),
        )

    def overall_rate(self) -> Column:
        """Return the failure rate across all training attempts."""
        rate = self.hosts.select(
            F.sum("host_failures") / F.sum("host_attempts")
        ).scalar()
        return F.coalesce(rate, F.lit(_DEFAULT_FAILURE_RATE))

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add the failure probability ``p_fail``. Requires ``url`` and ``response_id`` columns."""
        df = attempts.withColumn("host", host("url"))
        df = lookup(df, measure(self.hosts), ["host"], spread_by=["response_id"])
        df = lookup(df, measure(self.urls), ["url"], spread_by=["response_id"])
        host_rate = _smoothed_failure_rate(
            "host", self.overall_rate(), _HOST_PRIOR_WEIGHT
        )
        url_rate = _smoothed_failure_rate("url", host_rate, _URL_PRIOR_WEIGHT)
        return df.select(*attempts.columns, url_rate.alias("p_fail"))


def _smoothed_failure_rate(level: str, prior: Column, weight: int) -> Column:
    failures = F.zeroifnull(f"{level}_failures")
    attempts = F.zeroifnull(f"{level}_attempts")
    return (failures + weight * prior) / (attempts + weight)
