"""URL filtering with allow/block rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Classification
is a single projection in the JVM with no shuffle, so hot hosts cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host_and_path(url: Column) -> list[Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or lacks ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return [
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``. Block rules win ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _extract_ngrams(column_name: str, size: int) -> Column:
    """Extract character n-grams from the host or path with boundary markers, prefixed by the column's initial."""
    ngrams = F.regexp_extract_all(
        F.concat(F.lit("^"), column_name, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}}))")
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(column_name[0]), ngram))


def _with_features(
    df: DataFrame, gram_sizes: Sequence[int], features: int
) -> DataFrame:
    ngrams = F.concat(
        *(
            _extract_ngrams(column_name, size)
            for column_name in ("host", "path")
            for size in gram_sizes
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=features, binary=True
    )
    return hashing_tf.transform(df.withColumn("grams", ngrams))


@dataclass(frozen=True)
class UrlClassifier:
    """Predicts the probability that a URL should be blocked. Without a ``model``, every URL scores ``prior``."""

    model: LogisticRegressionModel | None
    prior: float
    gram_sizes: Sequence[int]

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_rows: int = 20_000,
        gram_sizes: Sequence[int] = (3, 4, 5),
        features: int = 1 << 17,
        reg_param: float = 1e-3,
    ) -> "UrlClassifier":
        """Train on ``url`` and the boolean ``blocked`` label, using at most ``max_rows`` rows sampled by hash.

        Rows with nulls and duplicate rows are dropped. If only one class is present, it is predicted
        for every URL; with no labels at all, every URL is allowed.
        """
        sample = (
            labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_rows)
            .select(*extract_host_and_path(F.col("url")), "label")
        )
        sample = materialize(sample)
        prior = sample.agg(F.avg("label")).first()[0] or 0.0
        if prior in (0.0, 1.0):
            return cls(None, prior, gram_sizes)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
        )
        return cls(
            estimator.fit(_with_features(sample, gram_sizes, features)),
            prior,
            gram_sizes,
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1 to a DataFrame with ``host`` and ``path`` columns."""
        if self.model is None:
            return df.withColumn("block_score", F.lit(self.prior))
        scored = self.model.transform(
            _with_features(df, self.gram_sizes, self.model.numFeatures)
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_score`` for each row.

    The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is blocked when
    its score exceeds ``threshold``. A null or malformed ``url`` is scored as an empty host and path. Rows are
    classified independently, so null ids and duplicate rows pass through. Other columns are ignored.
    """
    parsed_urls = pages.select("page_id", *extract_host_and_path(F.col("url")))
    scored = classifier.with_score(
        parsed_urls.withColumn("fit", _match_longest_rule(rules))
    )
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", predicted_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "block_score")
