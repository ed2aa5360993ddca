"""URL filter: explicit rules first, the reputation of the host where no rule fits.

Reputation is the share of good pages among a host's labelled pages, shrunk by empirical Bayes. A
suffix such as ``org`` is shrunk towards all pages, a registered domain towards its suffix and a host
towards its domain, each through a beta-binomial prior whose strength is fitted to how much the
members of that level differ. A page is blocked only if the upper bound of its host's posterior is
below ``least_good``: a host with few labelled pages keeps the benefit of the doubt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import written


@dataclass(frozen=True)
class Rule:
    """A verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """``deviations`` posterior standard deviations above the mean make the upper bound."""

    least_good: float = 0.5
    deviations: float = 2.0


# Suffixes under which domains are registered at the third label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def readable(html: Column, most_symbols: float = 0.1) -> Column:
    """Outcome of a page by its contents: false where over ``most_symbols`` of the visible words come with runs of symbols.

    Scripts, styles, comments and tags aren't visible. Null for a page without words.
    """
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    words, runs = F.regexp_count(visible, F.lit(r"\S+")), F.regexp_count(visible, F.lit(r"([#$%*]|&amp;)\1\1"))
    return F.when(words > 0, runs <= words * most_symbols)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    return F.coalesce(
        F.lit(None).cast("struct<name:string,verdict:string>"),
        *(
            F.when(
                ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
                F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")),
            )
            for rule in ordered
        ),
    )


def _strength(level: DataFrame) -> float:
    """Prior strength, in pages, from how far the members' good pages scatter around their parents' share."""
    binomial = "n * prior * (1 - prior)"
    scatter, room = level.select(
        F.sum(F.expr(f"pow(good - n * prior, 2) - {binomial}")), F.sum(F.expr(f"(n - 1) * {binomial}"))).first()
    alike = min(max((scatter or 0.0) / room if room else 0.0, 0.001), 0.999)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of good pages.

    ``outcomes`` has ``host`` and ``good`` (true, false, or null for a page without a label). Returns
    ``host, labelled, mean, deviation``. Without any label every host gets the even prior.
    """
    good, labelled = F.sum(F.col("good").cast("long")), F.count("good")
    two = F.substring_index("host", ".", -2)
    suffix = F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(two)
    hosts = written(
        outcomes.groupBy("host").agg(F.coalesce(good, F.lit(0)).alias("good"), labelled.alias("n"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "good", "n"),
        "host-outcomes")
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    prior = F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2))
    parents = None
    for keys in (["suffix"], ["suffix", "domain"]):
        level = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        level = level.withColumn("prior", prior) if parents is None else level.join(parents, keys[:-1])
        s = _strength(level)
        parents = level.select(*keys, F.expr(f"(good + {s!r}D * prior) / (n + {s!r}D)").alias("prior"))
    level = hosts.join(parents, ["suffix", "domain"])
    s = _strength(level)
    a, b = F.expr(f"good + {s!r}D * prior"), F.expr(f"n - good + {s!r}D * (1 - prior)")
    return level.select(
        "host", F.col("n").alias("labelled"), (a / (a + b)).alias("mean"),
        F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("deviation"))


def filter_urls(pages: DataFrame, rules: list[Rule], reputation: Reputation = Reputation(), good: Column | None = None) -> DataFrame:
    """Allow or block every page.

    A page that a rule fits gets the rule's verdict. Hosts are rated by ``good``, a true, false or null outcome of
    each of ``pages``; where it is null or not given, the verdict of the page's rule is its outcome. Returns ``page_id, host, path, rule, verdict, mean, upper``, a row for each row of
    ``pages``; the last two rate the host. Pages without a host share the empty host's rating.
    """
    host, path = host_and_path(F.col("url"))
    outcome = F.lit(None).cast("boolean") if good is None else good
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), outcome.alias("good"))
    parsed = parsed.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    rated = host_reputation(parsed.select("host", F.coalesce("good", F.col("matched.verdict") == "allow").alias("good")))
    upper = F.least(F.lit(1.0), F.col("mean") + reputation.deviations * F.col("deviation"))
    rated = written(rated.select("host", "mean", upper.alias("upper")), "host-reputation")
    by_host = F.when(F.col("upper") < reputation.least_good, "block").otherwise("allow")
    return parsed.join(rated, "host").select(
        "page_id", "host", "path", F.col("matched.name").alias("rule"),
        F.coalesce("matched.verdict", by_host).alias("verdict"), "mean", "upper")
