"""Mixing rates of documents for target domain weights, with soft domain membership.

A classifier learned from labelled rows gives every document a posterior over domains. A
document then counts towards each domain by its posterior, and projected gradient descent
finds nonnegative rates (how often to use each document) whose expected token totals per
domain match the targets. An iteration is one aggregation to a row of totals; the steps
taken so far are all that is needed to state a document's rate, so rates are never stored.
Everything is DataFrame, SQL and pyspark.ml work inside the JVM.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import written

WORD_FEATURES = 4096
LEAST_PER_DOMAIN = 100


def domain_posteriors(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, domain_col: str,
                      max_labelled: int) -> tuple[DataFrame, list[str]]:
    """(id, tokens, p) for every row of `docs`, p being the posterior over the returned domains,
    which are all that `labelled` has. It is learned from about `max_labelled` rows chosen by a
    hash of the id, and more of rare domains, weighted by the rows that they stand for."""
    def words(df: DataFrame, *more: Column) -> DataFrame:
        found = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), "")
        return df.select(F.col(id_col).cast("long").alias("id"), found.alias("words"), *more)

    domain = F.col(domain_col).cast("string")
    known = labelled.where(domain.isNotNull())
    sizes = {r["domain"]: r["n"] for r in known.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("domain").collect()}
    domains, total = list(sizes), sum(sizes.values())
    if domains:
        share = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (
            d, min(1.0, max(max_labelled / total, LEAST_PER_DOMAIN / n)))])[domain]
        sample = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < share * float(1 << 40))
        sample = written(words(sample, domain.alias("domain"), (1 / share).alias("weight")), "labelled-words")
    target = words(docs).withColumn("tokens", F.size("words").cast("double"))
    if len(domains) < 2:
        return written(target.select("id", "tokens", 
                                     F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>").alias("p")),
                       "posteriors"), domains
    model = Pipeline(stages=[
        StringIndexerModel.from_labels(domains, inputCol="domain", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=30, regParam=1e-4, weightCol="weight"),
    ]).fit(sample)
    for stage in model.stages[1:]:
        target = stage.transform(target)
    return written(target.select("id", "tokens", vector_to_array("probability").alias("p")), "posteriors"), domains


def mixing_rates(docs: DataFrame, labelled: DataFrame | None = None, targets: dict[str, float] | None = None,
                 id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang",
                 total_tokens: float | None = None, least_rate: float = 0.0, evenness: float = 0.5,
                 max_labelled: int = 10_000, steps: int = 40, tolerance: float = 1e-4) -> DataFrame:
    """(id_col, tokens, domain, posterior, rate, copies) for every row of `docs`.

    `rate` is how often to use the document and `copies` that number made whole, the fraction
    being settled by a hash of the id. `targets` are the domains' weights, and one
    that no labelled row has is an error; without them a
    domain's present share to the power 1 - `evenness` is taken. `total_tokens` defaults to the
    present total, or, where `least_rate` keeps documents from being left out, to the smallest
    total that needs no domain to shrink below that rate. `labelled` defaults to the rows of
    `docs` with a domain; rows without one are placed by their text alone.

    Targets that are not reached within `steps`, such as those of domains without documents, give
    a warning that says how near the rates come.

    Null, empty and blank texts have no tokens and do not count. Repeated rows get the same
    rate each. Without any labelled row or any token every rate is 1. Other columns are ignored.
    """
    posteriors, domains = domain_posteriors(docs, docs if labelled is None else labelled, id_col, text_col,
                                            domain_col, max_labelled)
    if domains and (unknown := sorted(set(targets or ()) - set(domains))):
        raise ValueError(f"no labelled row has the target domains {unknown}")
    at = range(len(domains))
    present = posteriors.agg(F.count(F.lit(1)), *[F.sum(F.col("tokens") * F.col("p")[k]) for k in at]).first()[1:]
    rate: Column = F.lit(1.0)
    if sum(x or 0 for x in present) > 0:
        weights = [targets.get(d, 0.0) if targets else x ** (1 - evenness) for d, x in zip(domains, present)]
        weights = [w / sum(weights) for w in weights]
        total = total_tokens or (max(least_rate * x / w for x, w in zip(present, weights) if w) if least_rate
                                 else sum(present))
        taken: list[Column] = []
        for _ in range(steps):
            if taken:
                rate = F.aggregate(F.array(*taken), F.lit(1.0), lambda r, step: F.greatest(
                    F.lit(float(least_rate)), r - sum((F.col("p")[k] * step[k] for k in at), F.lit(0.0))))
            sums = posteriors.agg(*[F.sum(rate * F.col("tokens") * F.col("p")[k]) for k in at]).first()
            off = [s - w * total for s, w in zip(sums, weights)]
            if max(map(abs, off)) <= tolerance * total:
                break
            taken.append(F.array(*[F.lit(o / x if x else 0.0) for o, x in zip(off, present)]))
        else:
            reached = ", ".join(f"{d} {s:.0f} of {w * total:.0f}" for d, s, w in zip(domains, sums, weights))
            warnings.warn(f"the mix is off its targets after {steps} steps; tokens reached: {reached}")
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    named = F.array(*[F.lit(d) for d in domains]) if domains else F.array().cast("array<string>")
    return posteriors.withColumn("rate", rate).select(
        F.col("id").alias(id_col), F.col("tokens").cast("long").alias("tokens"),
        F.get(named, F.array_position("p", F.array_max("p")).cast("int") - 1).alias("domain"),
        F.col("p").alias("posterior"), "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))
