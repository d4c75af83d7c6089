"""URL rules over pages: a blocked Bloom filter before an exact hash join.

A rule names a host and the beginning of a path, such as ``example.net/en/``,
and covers the host with all its subdomains.  Every URL yields one key for each
shape of rule (so many host labels, so many path characters).  The filter is a
small table of 256-bit blocks that is sent to all tasks and stops nearly all
keys; what passes is joined with the rules by equality, which removes the false
hits.  Only built-in functions are used."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.bloom import bloom_blocks, filter_size, mark_possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``rule`` (host and beginning of the path) and ``verdict``
    (allow or block).  The longest rule that fits decides; of two equal rules
    block wins.  A URL that fits no rule, among them null and those without
    ``://``, has a null rule and the default verdict.  Columns of ``pages``
    with those four names are replaced."""
    listed = (rules.filter("rule is not null")
              .groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .withColumn("labels", F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))
              .withColumn("path_chars", F.length("rule") - F.length(F.substring_index("rule", "/", 1))))
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    # Labels and path lengths of a URL are bounded, and so are their pairs.
    shapes = [r.asDict() for r in listed.select("labels", "path_chars").distinct().collect()]
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    blocks = filter_size(listed.count())
    # One list of shapes, so the plan does not grow with their number.
    fitting = F.filter(F.from_json(F.lit(json.dumps(shapes)), "array<struct<labels int, path_chars int>>"),
                       lambda shape: F.length("path") >= shape.path_chars)
    keys = F.transform(fitting, lambda shape: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -shape.labels),
        F.substring("path", F.lit(1), shape.path_chars)))
    probes = (pages.select("host", "path").distinct()
              .select("host", "path", F.explode(F.array_distinct(keys)).alias("rule")))
    possible = mark_possible(probes, "rule", bloom_blocks(listed, "rule", blocks), blocks).filter("possible")
    verdicts = (possible.select("host", "path", "rule").join(listed.select("rule", "verdict"), "rule")
                .groupBy("host", "path")
                .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("hit"))
                .select("host", "path", "hit.rule", "hit.verdict"))
    return (pages.join(verdicts, ["host", "path"], "left")
            .select(*pages.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
