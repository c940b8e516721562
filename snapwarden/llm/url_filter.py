"""Allowing or blocking web pages by their URL alone.

Rules written by hand come first. Whatever they leave open is judged by a logistic regression
over hashed character n-grams of host and path, learned from a small table of labelled URLs:
hosts that were never seen still share pieces such as ``casin`` or ``-bet`` with known ones.

Everything runs as DataFrame expressions and Spark's own estimators, without Python workers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the number of terms they are hashed to.
LENGTHS = (3, 4, 5)
TERMS = 1 << 16
#: So many labelled URLs of each kind are learned from at most, chosen by a hash of the URL.
LABELLED_URLS = 5_000
#: A URL is blocked from this probability on.
THRESHOLD = 0.5

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for a null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end, as it is written."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules that fits, else null.

    A rule is a host and the beginning of a path, such as ``example.org/blog/``. It fits that
    host and all its subdomains. Of two equally long rules that fit, the longer host wins.
    """
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        return own & path.startswith(slash + rest)

    in_order = sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0]), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in in_order], F.lit(None).cast("string"))


def _grams(text: Column, mark: str, length: int) -> Column:
    """Each array is walked through once, so long texts cost no more per character."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    grams = F.transform(letters, lambda c: F.concat(F.lit(mark), c))
    for k in range(2, length + 1):
        grams = F.zip_with(grams, F.slice(letters, F.lit(k), F.size(letters) + 1),
                           lambda own, c: F.concat(own, c))
    return F.filter(grams, lambda g: g.isNotNull())


def character_grams(url: str | Column) -> Column:
    """All n-grams of the host and of the path, each marked with where it is from. The ends of
    the host count as characters."""
    host = F.concat(F.lit("^"), host_of(url), F.lit("$"))
    return F.concat(*[_grams(text, mark, n) for mark, text in (("h", host), ("p", path_of(url)))
                      for n in LENGTHS])


def train(labelled: DataFrame, url_column: str = "url", label_column: str = "blocked",
          limit: int = LABELLED_URLS) -> PipelineModel | None:
    """Learn from a table of URLs and labels (1: to be blocked, 0: to be allowed).

    At most ``limit`` distinct URLs of each label are used. Rows with a null in either column
    are ignored; without any row left there is no model.
    """
    known = labelled.select(F.col(url_column).alias("url"),
                            F.col(label_column).cast("double").alias("label")).dropna().distinct()
    order = [F.xxhash64("url"), "url"]
    urls = (known.where("label > 0").orderBy(*order).limit(limit)
            .unionAll(known.where("label <= 0").orderBy(*order).limit(limit)))
    terms = urls.select("label", character_grams("url").alias("grams"))
    if terms.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="terms", numFeatures=TERMS, binary=True),
        LogisticRegression(featuresCol="terms", regParam=0.001, maxIter=25, tol=1e-4),
    ]).fit(terms)


def judge(pages: DataFrame, rules: Mapping[str, str], model: PipelineModel | None,
          url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``:
    the rule's, or else what the model says; columns of these names are replaced.

    A null URL or one without ``://`` has no host and no path, so no rule fits it and the model
    judges it by what is usual. Without a model, whatever no rule blocks is allowed.
    """
    url = F.col(f"page.`{url_column}`")
    rows = pages.select(F.struct("*").alias("page"))
    chance = F.lit(0.0)
    if model is not None:
        rows = model.transform(rows.withColumn("grams", character_grams(url)))
        chance = vector_to_array("probability")[1]
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    named = rows.select("page", chance.alias("chance"), host_of(url).alias("host"),
                        path_of(url).alias("path"))
    ruled = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.when(F.col("chance") >= THRESHOLD, BLOCK).otherwise(ALLOW))
    return ruled.select(*[F.col(f"page.`{c}`").alias(c) for c in own], "host", "path", "rule",
                        verdict.alias("verdict"))
