"""URL filter: a list of rules first, then association rules mined from all pages.

The list judges hosts with their subdomains by path; its verdicts label the URLs
that it covers.  FP-growth finds the combinations of host and path tokens that the
labels go with.  Their confidence counts all pages, those without a label too: a token that
ordinary pages have as well says nothing, even if the list only ever blocks it.  Combinations
with enough support and confidence judge the URLs that no listed rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.llm.groups import written

VERDICT = "verdict="


@dataclass(frozen=True)
class ListedRule:
    """A verdict (allow or block) for a host and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The parts of a host and the segments of a path, digits written as 0; each once."""
    parts = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(parts, segments), lambda t: F.length(t) > 5))


def _token_table(sets: DataFrame) -> DataFrame:
    """``token, pages`` of the distinct token sets ``held`` with their page counts ``n``.

    Tokens that always occur on the same pages say the same, so only the first of them is kept: a
    site whose pages share ten path segments would otherwise have a thousand combinations of these alone.
    Which pages a token is on is told by its sets' hashes, combined to 128 bits.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "held")).alias(f"mark{seed}") for seed in (0, 1)]
    distinct = sets.groupBy("held").agg(F.sum("n").alias("n"))
    tokens = distinct.select("held", "n", F.explode("held").alias("token")).groupBy("token").agg(F.sum("n").alias("pages"), *marks)
    return tokens.groupBy("pages", "mark0", "mark1").agg(F.min("token").alias("token")).select("token", "pages")


def _indexed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as ``key``."""
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(tokens, "token").groupBy("tokens").agg(
        F.min(F.struct("pages", "token"))["token"].alias("key"))
    return rules.join(rarest, "tokens")


def _contained(rules: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of a rule and a token set that holds all its tokens, by the index of the rules' ``key`` tokens."""
    index = rules.withColumn("token", F.col("key"))
    found = sets.withColumn("token", F.explode("held")).join(index, "token").drop("token")
    return found.where(F.size(F.array_except("tokens", "held")) == 0)


def mine_url_rules(pages: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with a verdict: ``tokens, key, verdict, confidence, support``, ``key`` being the rarest token.

    ``pages`` has ``tokens`` and ``verdict``, NULL where the list decides nothing.  Support is a
    share of the pages with a verdict, confidence one of all pages that hold the tokens.  A rule is left out if
    part of its tokens alone points to the same verdict with no less confidence.
    """
    sets = written(pages.groupBy(F.col("tokens").alias("held"), F.col("verdict").alias("of")).agg(F.count("*").alias("n")), "url-sets")
    tokens = written(_token_table(sets), "url-tokens")
    kept = sets.where("of IS NOT NULL").select("*", F.explode_outer("held").alias("token")).join(
        tokens.select("token", F.col("token").alias("item")), "token", "left").groupBy("held", "of", "n").agg(F.collect_set("item").alias("items"))
    items = kept.select(F.concat("items", F.array(F.concat(F.lit(VERDICT), "of"))).alias("items"), F.explode(F.sequence(F.lit(1), F.col("n")))).select("items")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    likely = _indexed(
        model.associationRules
        .where(F.col("consequent")[0].startswith(VERDICT))
        .select(F.sort_array("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 99).alias("verdict"), "support"),
        tokens)
    agreed = F.sum(F.when(F.col("of") == F.col("verdict"), F.col("n")).otherwise(0))
    rules = written(
        _contained(likely, sets).groupBy("tokens", "key", "verdict").agg((agreed / F.sum("n")).alias("confidence"), F.first("support").alias("support"))
        .where(F.col("confidence") >= min_confidence), "url-rules")
    wide = rules.select(F.col("tokens").alias("held"), F.col("verdict").alias("of"), F.col("confidence").alias("reached"))
    needless = _contained(rules, wide).where(
        "size(tokens) < size(held) AND verdict = of AND confidence >= reached").select(
        F.col("held").alias("tokens"), F.col("of").alias("verdict")).distinct()
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, listed: Sequence[ListedRule], url: str = "url", min_support: float = 0.005,
               min_confidence: float = 0.9, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the listed rule that decided, like ``example.org/a/``, else NULL) and ``verdict``.

    The longest listed rule that fits decides.  Else the mined rule of most confidence does (of
    equal ones, block), and without one the verdict is ``default``.  All rows and columns stay; columns of
    these four names are replaced.  A NULL URL has an empty host and path.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    placed = pages.withColumns({"_host": host, "_path": path}).withColumns({"host": F.col("_host"), "path": F.col("_path")})
    placed = placed.drop("_host", "_path", "rule", "verdict")
    order = sorted(listed, key=lambda r: -len(r.host + r.path))
    hits = [r.fits(F.col("host"), F.col("path")) for r in order]
    none = F.lit(None).cast("string")
    judged = placed.withColumns({
        "rule": F.coalesce(*[F.when(hit, F.lit(r.host + r.path)) for r, hit in zip(order, hits)], none),
        "_listed": F.coalesce(*[F.when(hit, F.lit(r.verdict)) for r, hit in zip(order, hits)], none),
        "_tokens": url_tokens(F.col("host"), F.col("path")),
    })
    rules = mine_url_rules(judged.select(F.col("_tokens").alias("tokens"), F.col("_listed").alias("verdict")), min_support, min_confidence)
    open_sets = judged.where("_listed IS NULL").select(F.col("_tokens").alias("held")).distinct()
    mined = written(_contained(rules, open_sets).groupBy("held").agg(
        F.max(F.struct("confidence", "verdict")).alias("best")).select(F.col("held").alias("_tokens"), F.col("best.verdict").alias("_mined")), "url-verdicts")
    return judged.join(mined, "_tokens", "left").withColumn(
        "verdict", F.coalesce("_listed", "_mined", F.lit(default))).drop("_tokens", "_listed", "_mined")
