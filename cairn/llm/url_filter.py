"""Allow or block URLs by host and path rules, and the rest by two character language models.

One model learns accepted URLs, the other rejected ones.  A URL is blocked if the rejected
model explains it better by more than a calibrated margin per character.  All steps are
built-in Spark expressions; the models together are one array of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.frames import free_name, need, stored


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

#: Parts of host names that public block lists are full of; URLs with one train the rejected model.
UNWANTED = ("casino", "bets", "pills", "spam", "ads-", "porn", "xxx", "loan")

#: Digits count as 0; any other character as the one after the last of these.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_~%"
KINDS = len(SYMBOLS) + 2
#: How many observations the shorter context weighs in a longer one's estimate.
BACK_OFF = 4.0
#: The share of accepted URLs that the calibrated margin may block.
FALSE_ALARMS = 0.005


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; NULL without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def triples(text: Column) -> Column:
    """The code of every character with the two before it, from 0 to ``KINDS ** 3 - 1``."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    kind = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.when(F.instr(F.lit(SYMBOLS), c) > 0, F.instr(F.lit(SYMBOLS), c)).otherwise(KINDS - 1))
    codes = F.concat(F.array(F.lit(0), F.lit(0)), kind)
    two = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: a * KINDS + b)
    full = F.zip_with(two, F.slice(codes, 3, F.size(codes)), lambda ab, c: ab * KINDS + c)
    return F.slice(full, 1, F.size(codes) - 2)


def surprise_table(counts: DataFrame) -> DataFrame:
    """One row with ``weights``: for each triple, how much likelier the rejected model finds its last character.

    ``counts`` has ``triple``, ``accepted`` and ``rejected``.  Each model mixes the estimates of
    contexts of two, one and no characters, the shorter ones weighing less the more was seen.
    """
    grid = counts.sparkSession.range(KINDS ** 3).select(F.col("id").cast("int").alias("triple")).join(counts, "triple", "left").fillna(0)
    last, middle, context = F.col("triple") % KINDS, F.floor(F.col("triple") / KINDS) % KINDS, F.floor(F.col("triple") / KINDS)

    def likelihood(n: str) -> Column:
        total = lambda *by: F.sum(n).over(Window.partitionBy(*by))
        none = (total(last) + 1) / (total(F.lit(0)) + KINDS)
        one = (total(middle, last) + BACK_OFF * none) / (total(middle) + BACK_OFF)
        return (F.col(n) + BACK_OFF * one) / (total(context) + BACK_OFF)

    weighed = grid.select("triple", F.log(likelihood("rejected") / likelihood("accepted")).alias("weight"))
    return weighed.agg(F.transform(F.array_sort(F.collect_list(F.struct("triple", "weight"))), lambda t: t["weight"]).alias("weights"))


def weight_array(table: DataFrame) -> Column:
    """The weights as a constant, which every task looks up without a join.  Their number,
    ``KINDS ** 3``, does not depend on the data."""
    weights = table.first()["weights"]
    return F.split(F.lit(" ".join(f"{w:.4f}" for w in weights)), " ").cast("array<double>")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one, the models do.  URLs whose host holds an
    ``unwanted`` part train the rejected model, the other URLs the accepted one, repeated URLs as
    often as they occur.  A NULL or unparsable URL has an empty host and path, a score of 0
    and is allowed, as are all URLs without a rule if one of the models has nothing to learn
    from.  Every row is kept; columns with the names of the new ones are replaced.
    """
    need(pages, url)
    host, path = host_and_path(F.col(url))
    codes, bad = free_name(pages, "url_triples"), free_name(pages, "url_unwanted")
    parted = pages.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    coded = parted.withColumns({codes: triples(F.concat("host", "path")), bad: F.col("host").rlike("|".join(unwanted))})
    counts = stored(coded.select(F.explode(codes).alias("triple"), bad).groupBy("triple").agg(
        F.count_if(F.col(bad)).alias("rejected"), F.count_if(~F.col(bad)).alias("accepted")), "url_counts")
    table = weight_array(surprise_table(counts))
    total = F.aggregate(codes, F.lit(0.0), lambda sum_, t: sum_ + F.element_at(table, t + 1))
    scored = coded.withColumn("url_score", F.when(F.size(codes) > 0, total / F.size(codes)).otherwise(0.0))
    margin = scored.where(~F.col(bad)).agg(F.percentile_approx("url_score", 1 - FALSE_ALARMS, 10_000)).first()[0]
    examples = counts.agg(F.sum("rejected"), F.sum("accepted")).first()
    limit = max(margin or 0.0, 0.0) if all(examples) else float("inf")
    by_model = F.when(F.col("url_score") > limit, "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_model)}).drop(codes, bad)
