"""Decides which URLs to crawl or keep: by rules, and where none fits by gradient-boosted trees.

The trees see lexical features only: lengths, depth, digit and sign shares, entropy, parameters, and
how often other URLs of the same suffix are blocked. They are trained on labelled URLs. For crawled pages, the
label says whether the page's own text is mostly junk, so that further URLs can be judged before they are fetched.

Defined cases: a null URL or one without ``://`` has an empty host and path, which fit no rule. If the
labels are missing or all alike, URLs without a rule get that label, or are allowed. Repeated rows get equal verdicts.
A page without text has no label.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.session import broadcast_within, reliable_checkpoint

#: Labelled URLs that the trees are trained on, about, chosen by a hash of the URL.
SAMPLE_ROWS = 50_000
TREES = 20
DEPTH = 4
#: Parts of the labelled URLs; suffix shares for one part are counted in the others.
FOLDS = 5
#: URLs' worth of the overall share that each suffix share starts from.
PRIOR_URLS = 5
#: Share of a page's text in runs of three or more equal signs from which it is junk.
JUNK_FROM = 0.03

#: An action and where it holds: a host with its subdomains, and the beginning of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
FEATURES = ("length", "host_length", "depth", "host_parts", "digits", "signs", "entropy", "parameters", "suffix_blocked", "suffix_urls")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part behind ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and the path behind it."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(found, parts, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(found, parts, 2)


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """Place and action of the longest rule that fits, or null. ``rules`` is a short curated list."""
    place, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, where in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = where.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        place, action = F.when(fits, where).otherwise(place), F.when(fits, what).otherwise(action)
    return place, action


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    length = F.greatest(F.length(url), F.lit(1))
    kept = lambda pattern: F.length(url) - F.length(F.regexp_replace(url, pattern, ""))
    each = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "length": F.length(url), "host_length": F.length(host), "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")),
        "host_parts": F.size(F.split(host, r"\.")), "digits": kept("[0-9]") / length, "signs": kept("[^A-Za-z0-9]") / length,
        "entropy": F.aggregate(each, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


def holds_junk(html: Column) -> Column:
    """1 for a page whose text has many runs of equal signs, such as ``###``, 0 for others, null without text."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>|\s+", "")
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    signs = F.length(text) - F.length(F.regexp_replace(text, r"([^\p{L}\p{N}])\1{2,}", ""))
    return F.when(text != "", (signs >= JUNK_FROM * F.length(text)).cast("double"))


def suffix_shares(labelled: DataFrame) -> DataFrame:
    """``suffix, fold, suffix_blocked, suffix_urls``: counted outside of each fold, and for fold -1 over all labelled URLs."""
    counts = reliable_checkpoint(labelled.groupBy("suffix", "fold").agg(F.count("label").alias("n"), F.sum("label").alias("blocked")))
    whole = counts.groupBy("suffix").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    n, blocked = counts.agg(F.sum("n"), F.sum("blocked")).first()
    each = whole.join(counts, "suffix").select("suffix", "fold", (F.col("all_n") - F.col("n")).alias("n"), (F.col("all_blocked") - F.col("blocked")).alias("blocked"))
    both = each.unionByName(whole.select("suffix", F.lit(-1).alias("fold"), F.col("all_n").alias("n"), F.col("all_blocked").alias("blocked")))
    return both.select("suffix", "fold", ((F.col("blocked") + PRIOR_URLS * blocked / n) / (F.col("n") + PRIOR_URLS)).alias("suffix_blocked"),
                       F.log1p("n").alias("suffix_urls"))


def judge_urls(pages: DataFrame, label: Column | None = None, url: str = "url", key: str = "page_id", rules=RULES,
               sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row for each page: its id, host, path, the rule that decides it, the trees' probability of blocking, and the verdict.

    ``label`` is an expression over the pages: 1 for URLs to block, 0 for others, null for unknown.
    """
    text = F.coalesce(F.col("url"), F.lit(""))
    host, path = host_and_path(F.col("url"))
    label = F.lit(None) if label is None else label
    parts = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), label.cast("double").alias("label")).select(
        "id", "label", text.alias("url"), host.alias("host"), path.alias("path"))
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    suffix = F.element_at(F.split("host", r"\."), -1)
    parts = reliable_checkpoint(parts.withColumns({"rule": rule, "action": action, "suffix": suffix} | lexical_features(F.col("url"), F.col("host"), F.col("path"))))

    labelled = parts.where("label is not null").withColumn("fold", F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    counts = labelled.agg(F.count("label"), F.sum("label")).first()
    result = [F.col("id").alias(key), "host", "path", "rule"]
    if not counts[0] or counts[1] in (0, counts[0]):
        usual = "block" if counts[0] and counts[1] else "allow"
        return parts.select(*result, F.lit(None).cast("double").alias("block_probability"), F.coalesce("action", F.lit(usual)).alias("verdict"))
    suffixes = broadcast_within(reliable_checkpoint(suffix_shares(labelled)))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def with_features(rows: DataFrame) -> DataFrame:
        known = rows.join(suffixes, ["suffix", "fold"], "left").fillna({"suffix_blocked": counts[1] / counts[0], "suffix_urls": 0.0})
        return assembler.transform(known)

    share = min(1.0, sample_rows / counts[0])
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="features", labelCol="label").fit(with_features(sample).select("features", "label"))
    judged = trees.transform(with_features(parts.withColumn("fold", F.lit(-1)))).withColumn("block_probability", vector_to_array("probability")[1])
    by_trees = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return judged.select(*result, "block_probability", F.coalesce("action", by_trees).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), holds_junk(F.col("html")))
