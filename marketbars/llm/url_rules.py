"""Allow and block rules for urls, by one sorted sweep over urls and rules.

A host is written from its last label to its first, each ended by a dot,
so `www.example.net` becomes `net.example.www.`. The urls of a host and of
all its subdomains then lie side by side: a rule covers one interval of
keys, and intervals either nest or lie apart. Both tables are dealt into
the same key ranges and sorted. The sweep keeps the rules whose interval is
open on a stack and takes the longest whose path fits.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.tables import read_table

# Verdict, host and path of each rule.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
              ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# The result of `page_verdicts`, for DuckDB.
PAGE_VERDICTS_SQL = r"""
WITH rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests),
rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/'))
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
          url_col: str = "url", ranges: int | None = None, range_sample: int = 20_000) -> DataFrame:
    """One row per row of `urls`: its id, `host`, `path`, `rule` and `verdict`.

    `rules` has `verdict`, `host` (lower case) and `path`. A rule fits its
    host and all subdomains if the url's path starts with its path; the
    longest rule wins, and among repeated ones the smallest verdict. Urls
    that are null or have no `://` have an empty host and path and get
    `default`. Ranges are cut at a sample of about `range_sample` keys,
    which decides only how evenly work is spread; a key that fills several
    ranges is dealt among them. Each rule goes to the ranges that its interval meets.
    """
    parts = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    keyed = parts.withColumn("key", F.concat(host_key(F.col("host")), F.col("path")))
    ranges = ranges or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, range_sample / max(1, urls.count()))
    sample = sorted(r["key"] for r in keyed.select("key").sample(share, seed=0).collect())
    edges = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, spread: pd.Series) -> pd.Series:
        places = np.array(edges, object)
        low, high = np.searchsorted(places, keys, "left"), np.searchsorted(places, keys, "right")
        return pd.Series(low + spread.to_numpy() % (high - low + 1), dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_met(starts: pd.Series) -> pd.Series:
        # Keys below a host end at its prefix with the last dot raised to the next character.
        return pd.Series([list(range(bisect.bisect_left(edges, s), bisect.bisect_right(edges, s[:-1] + "/") + 1))
                          for s in starts])

    opened = rules.select(host_key(F.col("host")).alias("key"), F.col("path"), F.col("verdict"),
                          F.concat("host", "path").alias("rule"))
    events = keyed.withColumn("range", range_of("key", F.pmod(F.xxhash64("id"), F.lit(1 << 20)))).unionByName(
        opened.withColumn("range", F.explode(ranges_met("key"))), allowMissingColumns=True)
    order = ["range", "key", F.col("rule").isNull(), "rule", "verdict"]
    kind = dict(keyed.dtypes)["id"]

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, stack = None, []
        for batch in batches:
            found, verdicts = [], []
            for at, key, path, rule, verdict in zip(batch["range"], batch["key"], batch["path"],
                                                    batch["rule"], batch["verdict"]):
                if at != here:
                    here, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, path, rule, verdict))
                fits = [(-len(s[2]), s[3], s[2]) for s in stack if path.startswith(s[1])] if rule is None else []
                _, verdict, rule = min(fits, default=(0, default, None))
                found.append(rule)
                verdicts.append(verdict)
            urls = batch["rule"].isna()
            yield batch.assign(rule=found, verdict=verdicts).loc[urls, ["id", "host", "path", "rule", "verdict"]]

    return (events.repartition(ranges, "range").sortWithinPartitions(*order)
            .mapInPandas(sweep, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge(read_table(spark, data_dir, "pages"), rules)
