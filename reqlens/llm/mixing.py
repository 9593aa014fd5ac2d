"""Sampling documents so that sources, languages and topics have the shares a training mix asks for."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Margins count as met once a round changes no weight by more than this factor.
TOLERANCE = 1e-6
MAX_ROUNDS = 50
#: A share further from its target than this, as a part of it, is reported.
REPORTED_GAP = 0.001
#: Topics, the texts they are fitted on (about as many), and the hashed words that tell them apart.
TOPICS = 12
TOPIC_SAMPLE = 10_000
TOPIC_WORDS = 4_096


def token_count(text: Column) -> Column:
    """Words of a text, as split by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_topics(docs: DataFrame, text_col: str = "text", name: str = "topic", topics: int = TOPICS,
                sample: int = TOPIC_SAMPLE) -> DataFrame:
    """``docs`` with a topic number by the words of each whole text, instead of any column called ``name``.

    Topics are clusters of word vectors, split in two where they vary most, which keeps them of similar size. Rarer
    words weigh more, down to those in a twentieth of the texts. The clusters are fitted on about ``sample`` distinct
    texts, chosen by a hash; then each text gets the nearest. Texts without words are alike. Without any text to fit
    on, all have topic 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{3,}"), 0)).alias("_words")
    every = max(1, docs.count() // sample)
    chosen = (docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct()
              .select(words.alias("_words")).where(F.size("_words") > 0))
    chosen = saved(chosen, "topic-sample")
    fitted_on = chosen.count()
    if fitted_on == 0:
        return docs.withColumn(name, F.lit(0))
    model = Pipeline(stages=[
        HashingTF(numFeatures=TOPIC_WORDS, binary=True, inputCol="_words", outputCol="_counts"),
        IDF(minDocFreq=fitted_on // 20, inputCol="_counts", outputCol="_weighted"),
        Normalizer(inputCol="_weighted", outputCol="_vector"),
        BisectingKMeans(k=topics, seed=1, featuresCol="_vector", predictionCol="_nearest")]).fit(chosen)
    found = model.transform(docs.drop(name).withColumn("_words", words))
    return found.withColumnRenamed("_nearest", name).drop("_words", "_counts", "_weighted", "_vector")


def text_form(text: Column) -> Column:
    """A coarse topic by the form of a text: ``licence``, ``table``, ``contact`` or ``prose``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.when(text.contains("License") | text.contains("Copyright"), "licence")
            .when(text.contains(" | "), "table").when(text.contains("@"), "contact").otherwise("prose"))


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares ``value, share``: each value's share of all tokens to the power ``exponent``, scaled to 1.

    An exponent of 1 keeps the shares as they are, 0 makes them equal.
    """
    values = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    weight = F.pow("tokens", F.lit(exponent))
    return values.select("value", (weight / F.sum(weight).over(Window.partitionBy())).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Fit the weights of ``cells`` to target shares of several columns, by iterative proportional fitting.

    ``cells`` has one row per combination of the columns, with its ``tokens``; a target has ``value`` and
    ``share``. Each round scales the weights to meet one column's shares after the other, until nothing
    changes. Combinations without tokens stay empty, and values without a target get weight 0. Returns
    ``cells`` with ``weight``: the tokens that a combination should have, out of as many in total.

    Targets may contradict each other, as when a language comes from one source only and the two differ in share.
    A warning then tells how far a share still was from its target in the last round; the last column's are met.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        target = target.select(F.col("value").alias("_value"), F.col("share").alias(f"_{column}"))
        fitted = fitted.join(target, fitted[column].eqNullSafe(target["_value"]), "left").drop("_value")
    for _ in range(MAX_ROUNDS):
        fitted = fitted.withColumns({"_before": F.col("weight"), "_gap": F.lit(0.0)})
        for column in targets:
            now = F.sum("weight").over(Window.partitionBy(column))
            goal = F.coalesce(F.col(f"_{column}"), F.lit(0.0)) * total
            fitted = fitted.withColumns({
                "_gap": F.greatest("_gap", F.when(now > 0, F.abs(goal / now - 1))),
                "weight": F.when(now > 0, F.col("weight") * goal / now).otherwise(0.0)})
        fitted = saved(fitted, "weights")
        change = F.when(F.col("_before") > 0, F.abs(F.col("weight") / F.col("_before") - 1)).otherwise(0.0)
        changed, gap = fitted.agg(F.max(change), F.max("_gap")).first()
        if (changed or 0) < TOLERANCE:
            break
    if (gap or 0) > REPORTED_GAP:
        warnings.warn(f"the target shares can't all be met: one is {gap:.1%} off")
    return fitted.select(*cells.columns, "weight")


def mix(docs: DataFrame, margins: Sequence[str], exponent: float = 0.8, targets: dict[str, DataFrame] | None = None,
        id_col: str = "doc_id", tokens_col: str = "n_tokens", seed: int = 42, probability_name: str = "probability",
        sampled_name: str = "sampled", copies_name: str = "copies", budget: float | None = None) -> DataFrame:
    """Choose documents so that each of the ``margins`` has its target shares of the tokens.

    ``targets`` gives ``value, share`` for a margin; the others get their present shares tempered by
    ``exponent``. Within a combination of the margins all documents have the same probability. The choice
    follows a hash of id and ``seed``, so it can be repeated.

    ``budget`` is the size of the mix in tokens for each token of ``docs``. Combinations with fewer tokens than
    their share of it are kept whole and repeated, so a scarce one takes nothing from the others. Without a
    budget nothing is repeated, and the mix is as large as the scarcest combination allows.

    Returns ``docs`` with ``probability``, ``sampled`` and ``copies``, how often the document stands in the mix;
    the targets are met by the tokens times the copies. The inverse probability weights a sampled document.
    Null is a value like any other. Documents without tokens weigh nothing and share the probability of their
    combination, or get 0 if it has no tokens at all. Rows that repeat an id are chosen together. An empty
    table gives an empty result, and columns that already have the new names are replaced.
    """
    docs = docs.drop(probability_name, sampled_name, copies_name)
    cells = saved(docs.groupBy(*margins).agg(F.sum(tokens_col).alias("tokens")), "cells")
    goals = {m: (targets or {}).get(m) or tempered_shares(cells, m, exponent) for m in margins}
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    fitted = rake(cells, goals).withColumn("ratio", ratio)
    scale = F.lit(budget) if budget is not None else 1 / F.greatest(
        F.max("ratio").over(Window.partitionBy()), F.lit(1e-300))
    expected = saved(fitted.select(*[F.col(m).alias(f"_margin_{m}") for m in margins],
                                   (F.col("ratio") * scale).alias("_expected")), "expected-copies")
    same = [docs[m].eqNullSafe(expected[f"_margin_{m}"]) for m in margins]
    unit = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("_expected")
    return (docs.join(expected, same, "left").drop(*[f"_margin_{m}" for m in margins])
            .withColumns({probability_name: F.least("_expected", F.lit(1.0)),
                          sampled_name: unit < F.col("_expected"),
                          copies_name: whole + (unit < F.col("_expected") - whole).cast("long")})
            .drop("_expected"))
