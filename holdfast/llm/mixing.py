"""Resample a corpus to match target domain weights, using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains.
Projected gradient descent then fits a nonnegative sampling rate per document, so that each domain's
expected token count meets its target. All row-level processing uses built-in Spark functions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import deduplicate_by_id, repeated
from holdfast.sources.scratch import materialize

WORD_BUCKETS = 2**16
OTHER_DOMAIN = "(other)"

_SMOOTHING = 0.1
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words.

    Attributes:
        evidence: At most ``WORD_BUCKETS`` rows of ``bucket`` and per-domain ``log_likelihoods``.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, domains: Sequence[str]) -> "DomainClassifier":
        """Train on all rows of a DataFrame with ``text`` and ``domain`` columns.

        Rows with a null domain are ignored, and unlisted domains are mapped to ``OTHER_DOMAIN``.
        Domains with no training words are dropped. If none remain, ``OTHER_DOMAIN`` is the only class.
        """
        domain = F.col("domain").cast("string")
        label = (
            F.when(domain.isin(*domains), domain)
            .otherwise(OTHER_DOMAIN)
            .alias("domain")
        )
        words = _words(
            labelled.filter(domain.isNotNull()).select(label, "text"), "domain"
        )
        counts = words.filter("bucket IS NOT NULL").groupBy("domain", "bucket").count()
        counts = materialize(counts, "domain-words")
        totals = dict(sorted(counts.groupBy("domain").sum("count").collect())) or {
            OTHER_DOMAIN: 1
        }

        def log_likelihood(name: str) -> Column:
            word_count = F.sum(
                F.when(F.col("domain") == name, F.col("count")).otherwise(0)
            )
            return F.log(
                (word_count + _SMOOTHING) / (totals[name] + _SMOOTHING * WORD_BUCKETS)
            )

        log_likelihoods = F.array(*map(log_likelihood, totals)).alias("log_likelihoods")
        log_priors = tuple(
            math.log(total / sum(totals.values())) for total in totals.values()
        )
        return cls(
            tuple(totals), log_priors, counts.groupBy("bucket").agg(log_likelihoods)
        )

    def memberships(
        self, docs: DataFrame, max_effective_words: float = 8.0
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (word count) and a ``posterior`` array in ``domains`` order.

        All words contribute, but because they are not independent, the log-likelihood is scaled to
        a length of at most ``max_effective_words``. This avoids overconfident posteriors for
        mixed-domain texts. A text with no words gets the priors.
        """
        domain_indices = range(len(self.domains))
        log_likelihood_sums = (
            _words(deduplicate_by_id(docs), "doc_id")
            .join(F.broadcast(self.evidence), "bucket", "left")
            .groupBy("doc_id")
            .agg(
                F.count("bucket").alias("n_tokens"),
                *(
                    F.sum(F.col("log_likelihoods")[k]).alias(f"sum_{k}")
                    for k in domain_indices
                ),
            )
        )
        damping = max_effective_words / F.greatest(
            "n_tokens", F.lit(max_effective_words)
        )
        logits = [
            self.log_priors[k] + damping * F.coalesce(f"sum_{k}", F.lit(0))
            for k in domain_indices
        ]
        odds = F.array(
            *(F.exp(F.col("logits")[k] - F.array_max("logits")) for k in domain_indices)
        )
        normalizer = sum(F.col("odds")[k] for k in domain_indices)
        posterior = F.array(*(F.col("odds")[k] / normalizer for k in domain_indices))
        with_odds = log_likelihood_sums.withColumn(
            "logits", F.array(*logits)
        ).withColumn("odds", odds)
        return with_odds.select("doc_id", "n_tokens", posterior.alias("posterior"))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    Attributes:
        rates: ``doc_id``, ``n_tokens``, the most likely ``domain``, ``posterior`` (in ``targets``
            order), ``rate``, and ``copies``: the rate stochastically rounded by hashing id and seed.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    def sample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` by the ``copies`` value for its id, preserving its columns."""
        return repeated(docs, self.rates)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] so expected domain token counts follow ``weights``.

    Weights are normalized over the classifier's domains; unlisted classes get zero weight. If none
    of its domains has a positive weight, every rate is 1. Infeasible targets get a least-squares
    fit; compare ``expected`` with ``targets``. Ids are handled as in ``deduplicate_by_id``, and an
    empty text gets the rate of a document whose posterior equals the priors.

    Args:
        total_tokens: Token count of the mixture. Defaults to the corpus size, or less if a domain
            cannot fill its share at ``max_rate``.
        tolerance: Stop when no domain changes by more than this fraction of its tokens in a step.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight may be negative")
    initial_rate = min(1.0, max_rate)
    doc_rates = materialize(classifier.memberships(docs), "memberships").withColumn(
        "rate", F.lit(initial_rate)
    )
    available = [
        tokens / initial_rate
        for tokens in _expected_tokens(doc_rates, len(classifier.domains))
    ]

    shares = [weights.get(domain, 0.0) for domain in classifier.domains]
    if any(shares):
        shares = [share / sum(shares) for share in shares]
        if total_tokens is None:
            max_totals = (
                max_rate * tokens / share
                for tokens, share in zip(available, shares)
                if share
            )
            total_tokens = min(sum(available), *max_totals)
        targets = [share * total_tokens for share in shares]
    else:
        targets = available

    # The loss is the sum of (expected - target)^2 / available, and distances between rate vectors
    # are weighted by token count. The gradient's Lipschitz constant is then 1, so the step size is 1.
    expected = [initial_rate * tokens for tokens in available]
    for step in range(1, max_steps + 1):
        negative_gradient = sum(
            F.col("posterior")[k]
            * ((targets[k] - expected[k]) / tokens if tokens else 0.0)
            for k, tokens in enumerate(available)
        )
        projected_rate = F.least(
            F.greatest(F.col("rate") + negative_gradient, F.lit(0.0)), F.lit(max_rate)
        )
        doc_rates = doc_rates.withColumn("rate", projected_rate)
        if step % _STEPS_PER_TABLE == 0:
            doc_rates = materialize(doc_rates, "rates")
        previous, expected = expected, _expected_tokens(doc_rates, len(available))
        if all(
            abs(new - old) <= tolerance * tokens
            for new, old, tokens in zip(expected, previous, available)
        ):
            break

    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(
        2**53
    )
    rates = doc_rates.select(
        "doc_id",
        "n_tokens",
        F.element_at(F.lit(list(classifier.domains)), top_domain_index).alias("domain"),
        "posterior",
        "rate",
        (F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("int"))
        .cast("int")
        .alias("copies"),
    )
    domains = classifier.domains
    return Mixture(rates, dict(zip(domains, targets)), dict(zip(domains, expected)))


def _words(docs: DataFrame, key_col: str) -> DataFrame:
    """Return ``key_col`` and the hash ``bucket`` of each word. Null buckets retain texts with no words."""
    tokens = F.split(F.col("text").cast("string"), r"[ \t-\r]+")
    bucket = F.when(
        F.col("word") != "", F.pmod(F.hash(F.lower("word")), F.lit(WORD_BUCKETS))
    )
    return docs.select(key_col, F.explode_outer(tokens).alias("word")).select(
        key_col, bucket.alias("bucket")
    )


def _expected_tokens(doc_rates: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = F.col("rate") * F.col("n_tokens")
    totals = doc_rates.agg(
        *(F.sum(sampled_tokens * F.col("posterior")[k]) for k in range(n_domains))
    ).first()
    return [total or 0.0 for total in totals]
