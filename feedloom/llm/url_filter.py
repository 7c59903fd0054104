"""URL filter: hand-written rules first, then a tree of path templates per host.

A URL's host is what stands between the first ``://`` and the next ``/``, ``?``
or ``#``, in lower case; its path follows up to ``?`` or ``#``. A rule names a
host and the start of a path, fits subdomains too, and the longest fitting rule
decides.

Other URLs are judged by the tree of their host's paths. A branch is a path
segment in lower case, or ``*`` for segments that hold a digit or are very long;
a template is a whole path of branches. The rules' verdicts serve as labels.
Branches of one parent are siblings where the same template goes on beneath
them. Siblings whose shares of blocked pages differ by no more than chance are
merged, and each template takes the smoothed share of what it is merged with.
Nothing sets a branch without labels apart, so it is merged with all its labelled
siblings, the deepest that there are. Where the share reaches the limit, the
template is rejected. A template without labelled siblings is allowed, and so are
null URLs and texts without ``://``, whose host and path are empty.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host and path start, and the verdict on what they fit.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MIN_PURITY = 0.9
# Branches whose shares lie within so many standard errors are merged.
ERRORS = 2.0
# Siblings are compared by steps of their share, so that a parent of many branches needs no comparison of all pairs.
STEPS = 20

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def path_template(path: Column) -> Column:
    """The path's segments, variable ones as ``*``; slashes at its ends don't count."""
    general = lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 30), F.lit("*")).otherwise(F.lower(s))
    return F.array_join(F.transform(F.split(F.trim(path, F.lit("/")), "/"), general), "/")


def with_siblings(templates: DataFrame) -> DataFrame:
    """Each template once for each of its branches, with the depth and what siblings there have in common."""
    branches = F.split("template", "/")
    # No path holds a question mark.
    common = lambda depth: F.array_join(F.transform(branches, lambda s, i: F.when(i == depth, F.lit("?")).otherwise(s)), "/")
    return templates.select("*", F.explode(F.sequence(F.lit(0), F.size(branches) - 1)).alias("depth")).withColumn("common", common(F.col("depth")))


def template_purity(templates: DataFrame) -> DataFrame:
    """(host, template, purity) for each (host, template, n, blocked) with pages to judge; n counts the labelled pages."""
    step = F.round(STEPS * F.col("blocked") / F.col("n"))
    labelled = with_siblings(templates.where("n > 0")).groupBy("host", "common", step.alias("step"))
    siblings = labelled.agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"), F.count(F.lit(1)).alias("branches"))
    # A branch is compared with the average sibling of each step.
    share = (F.col("blocked") + F.col("all_blocked") / F.col("branches")) / (F.col("n") + F.col("all_n") / F.col("branches"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + F.col("branches") / F.col("all_n")))
    apart = F.abs(F.col("blocked") / F.col("n") - F.col("all_blocked") / F.col("all_n")) > ERRORS * error
    alike = F.when(F.col("n") == 0, True).otherwise((F.col("step") == step) | ~apart)
    met = with_siblings(templates.where("asked")).join(siblings, ["host", "common"]).where(alike)
    merged = met.groupBy("host", "template", "depth").agg(((F.sum("all_blocked") + 1) / (F.sum("all_n") + 2)).alias("purity"))
    return merged.groupBy("host", "template").agg(F.max(F.struct("depth", "purity"))["purity"].alias("purity"))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """(key, host, path, rule, template, purity, verdict) for each row; purity only where no rule fits."""
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), path_template(F.col("path")).alias("template"))
    judged = judged.withColumn("verdict", verdicts[F.col("rule")])

    labelled = judged.where(F.col("rule").isNotNull())
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    templates = judged.groupBy("host", "template").agg(F.count("rule").alias("n"), blocked, F.max(F.col("rule").isNull()).alias("asked"))
    purity = template_purity(templates)
    # Only pages without a rule are looked up.
    rest = judged.where(F.col("rule").isNull()).drop("verdict").join(purity, ["host", "template"], "left")
    rest = rest.withColumn("verdict", F.when(F.col("purity") >= MIN_PURITY, "block").otherwise("allow"))
    columns = [key, "host", "path", "rule", "template", "purity", "verdict"]
    return labelled.withColumn("purity", F.lit(None).cast("double")).select(*columns).unionByName(rest.select(*columns))
