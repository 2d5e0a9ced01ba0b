"""Judge URLs by rules on hosts and paths, through hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import stored

#: Hexadecimal digits of a digest that serve as join key.
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL as written; both empty for null or without ``://``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``;
    only its letters A-Z are lower-cased. The path ends before ``?`` or ``#``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix joined to every path prefix that a rule could have.

    Suffixes start at a label of the host. ``path_lengths`` are the lengths
    of the rules' paths, so each "starts with" test becomes an equality.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    prefixes = F.transform(lengths, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains, if the
    path starts with the rule's. The longest rule text wins, then the longer
    host, and block wins over allow for the same rule. Pages without a fitting
    rule get a null ``rule`` and the ``default`` verdict; so do null and
    malformed URLs. Pages keep their number, repeated rows included; their
    columns named like the added ones are replaced.

    Each distinct URL is expanded once, and its expressions meet the rules in
    an equi-join on the first digits of their SHA-256; the full digest then
    confirms. The rules found are stored before pages look them up, so pages
    that share a URL or have none can be split over tasks. Only the distinct lengths of rule paths reach the driver, at
    most one number for each possible path length.
    """
    text = F.concat("host", "path")
    named = rules.where("host is not null and path is not null").select(
        text.alias("rule"), F.length("host").alias("_host_length"), F.col("verdict").alias("_verdict"), F.sha2(text, 256).alias("_digest")
    )
    named = named.groupBy("rule", "_host_length", "_digest").agg(F.max("_verdict").alias("_verdict"))
    lengths = sorted(r[0] for r in rules.where("host is not null and path is not null").select(F.length("path")).distinct().collect())
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url_column))
    urls = pages.where(F.col(url_column).isNotNull()).select(F.col(url_column).alias("_url")).distinct()
    url_host, url_path = host_and_path(F.col("_url"))
    expanded = (
        urls.select("_url", F.explode(expressions(url_host, url_path, lengths)).alias("_expression"))
        .select("_url", F.sha2("_expression", 256).alias("_found"))
        .withColumn("_prefix", F.substring("_found", 1, PREFIX_DIGITS))
    )
    fitting = expanded.join(named.withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS)), "_prefix").where("_found = _digest")
    best = fitting.groupBy("_url").agg(F.max(F.struct(F.length("rule").alias("n"), "_host_length", "rule", "_verdict")).alias("_best"))
    return (
        pages.join(stored(best, "url-rules"), F.col(url_column) == F.col("_url"), "left")
        .withColumns({"host": host, "path": path, "rule": F.col("_best.rule"), "verdict": F.coalesce("_best._verdict", F.lit(default))})
        .drop("_url", "_best")
    )
