"""URL filtering by rules, and by a character model where no rule fits.

Rules judge the URLs whose host and path they name.  Their verdicts also teach two
Markov models of characters, one of accepted and one of rejected URLs.  The models
look back two characters, one or none, as far as they have seen the context, and the
difference of their log-likelihoods for each character judges all other URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ALLOW, BLOCK = "allow", "block"
#: What URLs are reduced to before they're modelled: 40 characters, so at most 64,000 different triples exist.
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&%:#^$~"
#: Weight of the shorter context, in observations.
_PRIOR = 2.0


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host and path of url; both are empty if url is null or has no `://`."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.expr("IF(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(F.translate(host, upper, lower), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))


def _triples(urls: DataFrame) -> DataFrame:
    """One row for each three characters of plain, the reduced URL; two marks stand before it and one after it."""
    return urls.withColumn("triple", F.explode_outer(F.expr("transform(sequence(1, length(plain) - 2), i -> substring(plain, i, 3))")))


def _model(urls: DataFrame) -> DataFrame:
    """(triple, weight): how much each triple speaks for an accepted URL; 64,000 rows at most."""
    counts = _triples(urls).groupBy("triple").agg(*[F.coalesce(F.sum(F.when(F.col("known") == v, F.col("copies"))), F.lit(0)).alias(v) for v in (ALLOW, BLOCK)])

    def log_likelihood(kind: str) -> Column:
        def total(*by: Column) -> Column:
            return F.sum(kind).over(Window.partitionBy(*by))
        last, last_two, first_two, middle = (F.substring("triple", *x) for x in ((3, 1), (2, 2), (1, 2), (2, 1)))
        one = (total(last) + 1) / (total(F.lit(0)) + len(_SYMBOLS))
        two = (total(last_two) + _PRIOR * one) / (total(middle) + _PRIOR)
        return F.log((F.col(kind) + _PRIOR * two) / (total(first_two) + _PRIOR))

    return counts.select("triple", (log_likelihood(ALLOW) - log_likelihood(BLOCK)).alias("weight"))


def filter_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Add host, path, rule, score and verdict to pages by their url.

    A rule is a host, then a slash and the beginning of a path, like `example.org/news/`.  It fits its host and all
    subdomains; of several that fit, the longest wins, and of equal ones a blocking rule.  rule is null where
    none fits; there the character models decide.  score is the log-likelihood difference for each character,
    above 0 for URLs that look accepted; the limit between the verdicts lies midway between the mean scores of
    the URLs that rules accept and reject.  Without URLs of both kinds to learn from, the others are allowed.

    Null and malformed URLs are judged as empty ones.  All other columns stay; older columns with these names are
    replaced.
    """
    rules = sorted([(rule, BLOCK) for rule in block] + [(rule, ALLOW) for rule in allow], key=lambda x: -len(x[0]))
    chosen = F.coalesce(*[F.when(_fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("known"))) for rule, verdict in rules],
                        F.lit(None).cast("struct<rule: string, known: string>"))
    added = ["host", "path", "rule", "score", "verdict"]
    old = [F.col(f"page.`{name}`") for name in pages.columns if name.lower() not in added]
    # The old columns travel as one struct, so that no name can clash.
    pages = with_host_and_path(pages.select(F.struct("*").alias("page"), "url"))
    letters = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), "[0-9]", "0"), r"[^a-z0./\-_?=&%:#]", "~")
    pages = pages.withColumns({"_rule": chosen, "_plain": F.concat(F.lit("^^"), letters, F.lit("$"))})
    # Equal URLs are scored once.
    urls = pages.groupBy(F.col("_plain").alias("plain"), F.col("_rule.known").alias("known")).agg(F.count("*").alias("copies"))
    model = F.broadcast(_model(urls))
    scores = _triples(urls.select("plain").distinct()).join(model, "triple").groupBy("plain").agg(F.avg("weight").alias("score"))
    means = urls.join(scores, "plain").groupBy("known").agg((F.sum(F.col("score") * F.col("copies")) / F.sum("copies")).alias("mean")).where("known IS NOT NULL").collect()
    limit = sum(row["mean"] for row in means) / 2 if len(means) == 2 else float("-inf")
    result = pages.join(scores.withColumnRenamed("score", "_score"), F.col("_plain") == F.col("plain"))
    judged = F.coalesce("_rule.known", F.when(F.col("_score") - limit >= 0, ALLOW).otherwise(BLOCK))
    return result.withColumns({"rule": F.col("_rule.rule"), "score": F.col("_score") - (limit if len(means) == 2 else 0.0), "verdict": judged}).select(*old, *added)
