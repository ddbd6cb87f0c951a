"""Allow or block pages by a list of host and path prefixes.

A listed entry such as ``example.com/en/`` covers its host, all subdomains and
every path that starts with its path; of several entries the longest decides.
Each page offers the entries that could cover it as canonical keys. A blocked
Bloom filter of the listed keys (one 64-bit block per key, four bits in it)
lets possible hits through to an exact hash join with the list, which removes
the false ones. The list can therefore be far larger than what fits into one
task, while most pages never reach the join.

Everything is built-in Spark expressions. Each page leaves the join as one row
through an aggregation with map-side combining, so a host that holds most of
the pages is no hot group.

Defined cases: a null url, or one without ``://``, has an empty host and path
and is covered by no entry. Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.files import input_path

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MOST_BLOCKS = 1 << 20

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _mask() -> Column:
    """Four of the 64 bits of the block of the key hashed in ``_hash``."""
    bits = [f"shiftleft(1L, cast(shiftrightunsigned(_hash, {k}) & 63 as int))" for k in (0, 6, 12, 18)]
    return F.expr(" | ".join(bits))


def _block(blocks: int) -> Column:
    return F.expr(f"cast(shiftrightunsigned(_hash, 30) & {blocks - 1} as int)")


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> Column:
    """The filter's blocks as one array, for use as a scalar."""
    masks = (
        keys.select(F.xxhash64(key).alias("_hash"))
        .select(_block(blocks).alias("block"), _mask().alias("mask"))
        .groupBy("block")
        .agg(F.bit_or("mask").alias("mask"))
    )
    held = F.map_from_entries(F.collect_list(F.struct("block", "mask")))
    return (
        masks.agg(held.alias("held"))
        .select(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda i: F.coalesce(F.col("held")[i], F.lit(0).cast("long"))))
        .scalar()
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for ``pages`` (page_id, url).

    ``rules`` has columns host, path (starting with ``/``) and verdict. Pages
    that no entry covers get ``otherwise``.
    """
    listed = rules.select(
        F.concat("host", "path").alias("_key"), F.col("verdict").alias("_verdict"), F.length("path").alias("_length")
    )
    entries, lengths = listed.agg(F.count(F.lit(1)), F.sort_array(F.collect_set("_length"))).first()
    blocks = min(MOST_BLOCKS, 1 << max(4, (entries // 4).bit_length()))
    labels = F.split(F.col("host"), r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    keys = F.flatten(
        F.transform(
            suffixes,
            lambda host: F.transform(
                F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                lambda n: F.concat(host, F.substring(F.col("path"), F.lit(1), n)),
            ),
        )
    )
    offered = (
        pages.select(
            F.monotonically_increasing_id().alias("_row"),
            "page_id",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
        )
        .withColumn("_key", F.explode(F.concat(F.array(F.lit(None).cast("string")), keys)))
        .withColumn("_hash", F.xxhash64("_key"))
    )
    held = F.get(bloom_filter(listed, "_key", blocks), _block(blocks))
    possible = offered.where(F.col("_key").isNull() | (held.bitwiseAND(_mask()) == _mask()))
    best = F.max(F.when(F.col("_verdict").isNotNull(), F.struct(F.length("_key"), "_key", "_verdict")))
    return (
        possible.join(listed.drop("_length"), "_key", "left")
        .groupBy("_row")
        .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best._key").alias("rule"),
            F.coalesce("best._verdict", F.lit(otherwise)).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the standing rules for every page's url."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(input_path(tables_dir, "pages")), rules)
