"""Allow or block URLs by rules for hosts and paths, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled examples: the trees learn from lexical features what blocked URLs
look like, and how often its domain's URLs are blocked, and judge the rest. A URL's own label never counts in what is
said of its domain. Rules often decide all labelled URLs of a domain alike; such domains count as unknown, since
trees would only repeat the rule. Features, training and scoring run in Spark's own functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.shared_folder import stored

#: Labelled URLs that the trees are trained on at most, chosen by hash.
TRAINING_URLS = 20_000
TREES = 20
DEPTH = 4
FEATURES = ("length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_urls", "suffix_blocked")
#: Labels are dealt to so many parts by URL; a URL's domain is judged by the other parts.
PARTS = 5


def host_and_path() -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of column ``url``; both empty without ``://``."""
    rest = F.regexp_extract("url", "(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path to verdict) that fits ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"), "labels": F.size(F.split("host", "\\.")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)), "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
        "suffix": F.substring_index("host", ".", -2), "part": F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int"),
    })


def _suffix_statistics(urls: DataFrame, blocked: Column) -> DataFrame:
    """Add the log number of URLs under each URL's domain, and the share of blocked ones among those decided.

    The share leaves out the URL's own part. Domains without both verdicts get what an unknown domain has.
    """
    of_part = lambda count: F.array(*(count(F.when(F.col("part") == i, blocked)) for i in range(PARTS)))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    found = urls.groupBy("suffix").agg(F.log1p(F.count("*")).alias("n_urls"), F.count(blocked).alias("n"), total(blocked).alias("n_blocked"),
                                       of_part(F.count).alias("own"), of_part(total).alias("own_blocked"))
    mixed = stored(found.where("n_blocked > 0 and n_blocked < n"), "suffixes")
    share = (F.col("n_blocked") - F.get("own_blocked", F.col("part")) + 1) / (F.col("n") - F.get("own", F.col("part")) + 2)
    return urls.join(mixed, "suffix", "left").withColumns({"suffix_urls": F.coalesce("n_urls", F.lit(0.0)), "suffix_blocked": F.coalesce(share, F.lit(0.5))})


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every URL.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts with its own; the
    longest wins. Where none fits, the verdict is that of trees trained on at most TRAINING_URLS decided URLs. If
    the rules decide no URL, or all alike, there is nothing to learn: the verdict is then that of all, or allow.
    A null URL has an empty host and path and is judged like any other; repeated rows are judged alike.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(rules)
    urls = stored(_lexical(urls.withColumns({"rule": rule, "verdict": verdict})), "urls")
    blocked = F.when(F.col("verdict") == "block", 1.0).when(F.col("verdict") == "allow", 0.0)
    urls = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_suffix_statistics(urls, blocked))
    training = urls.where("verdict is not null").select("features", blocked.alias("label"), F.xxhash64("url").alias("order"))
    training = training.orderBy("order", "label").limit(TRAINING_URLS).select("features", "label")
    training = stored(training, "training")
    classes = [r[0] for r in training.select("label").distinct().collect()]
    result = ["page_id", "host", "path", "rule"]
    if len(classes) < 2:
        return urls.select(*result, F.coalesce("verdict", F.lit("block" if classes == [1.0] else "allow")).alias("verdict"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(urls).select(*result, F.coalesce("verdict", learned).alias("verdict"))
