"""Judge URLs by site rules and, where none fits, by boosted trees over their spelling.

Everything is Spark expressions and Spark ML over the URL alone; the pages themselves
are not read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.quality_rules import bound
from fieldlab.llm.training import TRAINING_ROWS, boosted_margin, bounded_sample

#: Verdict by rule; a rule is a host, whose subdomains it covers, and the start of a path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

FEATURES = ["url_length", "host_length", "path_depth", "host_depth", "digit_share", "hyphens", "entropy", "parameters", "suffix_length", "suffix_digits"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case and its path; both empty without ``://`` or for a null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, start = rule.partition("/")
        found.append(F.when(((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(f"/{start}")), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Shannon entropy of a string's characters, in bits; 0 for an empty one."""
    share = lambda c: F.size(F.split(text, F.concat(F.lit(r"\Q"), c, F.lit(r"\E")), -1)) - 1
    part = lambda n: -n / F.length(text) * F.log2(n / F.length(text))
    return F.aggregate(F.transform(F.array_distinct(F.split(text, "")), share), F.lit(0.0), lambda a, n: a + F.when(n > 0, part(n)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the measures of a URL's spelling to rows with url, host and path."""
    count = lambda column, marks: F.length(F.regexp_replace(column, f"[^{marks}]+", "")).cast("double")
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_depth": count(F.col("path"), "/"),
        "host_depth": count(F.col("host"), "."),
        "digit_share": count(url, "0-9") / F.greatest(F.length(url), F.lit(1)),
        "hyphens": count(F.col("host"), r"\-"),
        "entropy": bound(url, entropy),
        "parameters": count(url, "=&"),
        "suffix_length": F.length(F.substring_index("host", ".", -1)).cast("double"),
        "suffix_digits": count(F.substring_index("host", ".", -1), "0-9"),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str] = SITE_RULES, training_rows: int = TRAINING_ROWS, block_at: float = 0.9) -> DataFrame:
    """``page_id``, host, path, the fitting rule and a verdict for every page's URL.

    URLs that a rule decides are the labelled ones: boosted trees learn from at most
    ``training_rows`` of them how blocked URLs are spelt, and block others from a
    probability of ``block_at``, as far more blocked sites than allowed ones are listed. Null and
    malformed URLs have an empty host and path and are judged by the trees too. Repeated
    rows are judged one by one; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    label = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double"))
    urls = lexical_features(urls.withColumn("label", label))
    labelled = bounded_sample(urls.where("label is not null"), "url", training_rows).persist()
    judged = boosted_margin(labelled, urls, FEATURES)
    verdict = F.when(F.coalesce(F.col("label") == 1, F.col("boosted") >= block_at), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.col("boosted").alias("block_probability"))
