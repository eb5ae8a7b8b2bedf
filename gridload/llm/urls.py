"""Judging URLs against a list of hosts and paths.

Every listed entry is a canonical host and path prefix. A blocked Bloom filter of
the entries, small enough to go to every task, drops the URLs that cannot be
listed; an exact join with the list then removes the filter's false hits.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8  # a block is 512 bits, one cache line; an entry sets one bit in each word
MAX_BLOCKS = 1 << 18  # 16 MB at most, however long the list
_SALTS = np.random.default_rng(1).integers(1, 1 << 63, WORDS_PER_BLOCK, dtype=np.int64) | 1


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_words(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Per hash, the filter words it uses and the bit it has in each."""
    block = (hashes.astype(np.uint64) >> np.uint64(20)) % np.uint64(blocks)
    bits = (hashes[:, None].astype(np.uint64) * _SALTS.astype(np.uint64)) >> np.uint64(58)
    return (block[:, None] * np.uint64(WORDS_PER_BLOCK) + np.arange(WORDS_PER_BLOCK, dtype=np.uint64),
            np.uint64(1) << bits)


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of a one-column DataFrame of 64-bit hashes.

    Tasks build partial word lists, and Spark merges them word by word, so the
    driver receives at most the filter itself.
    """
    column, = hashes.columns
    blocks = min(MAX_BLOCKS, max(1, hashes.count() // 32 + 1))

    def parts(batches):
        for batch in batches:
            places, bits = filter_words(batch[column].to_numpy(), blocks)
            yield pd.DataFrame({"word": places.ravel().astype(np.int64), "bits": bits.ravel().view(np.int64)})

    words = np.zeros(blocks * WORDS_PER_BLOCK, dtype=np.uint64)
    for row in hashes.mapInPandas(parts, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
        words[row["word"]] = row["bits"] & (1 << 64) - 1
    return words


def maybe_listed(words: np.ndarray):
    """A column function telling whether a hash may be in the filter; never wrong when it says no."""
    blocks = len(words) // WORDS_PER_BLOCK

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        places, bits = filter_words(hashes.to_numpy(), blocks)
        return pd.Series((words[places.astype(np.int64)] & bits != 0).all(axis=1))

    return test


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each page by the longest rule that fits its URL.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. Returns page_id,
    host, path, rule (null when none fits) and verdict (then ``default``). A null or
    malformed URL has an empty host and path, which no rule fits. Repeated pages
    each keep their row; of repeated rules that disagree, ``block`` wins.
    """
    rules = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"))
    words = build_filter(rules.select(F.xxhash64("rule_host", "rule_path").alias("hash")))
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().collect()]  # at most one per path length
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    names = F.split("host", r"\.")
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    keys = (pages.select("host", "path").distinct()
            .select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(
                F.slice(names, i, F.size(names)), "."))).alias("rule_host"))
            .select("*", F.explode(F.transform(fitting, lambda n: F.substring("path", F.lit(1), n))).alias("rule_path")))
    found = (keys.filter(maybe_listed(words)(F.xxhash64("rule_host", "rule_path")))
             .join(rules, ["rule_host", "rule_path"])
             .withColumn("rule", F.concat("rule_host", "rule_path"))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return (pages.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
