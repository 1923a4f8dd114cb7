"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of terms that mark toxic texts, how often such terms stand near a
second-person pronoun, and the rates of capitals, punctuation and obfuscated words. The terms, whole
words and word beginnings, are found from labelled rows by a significance test, for any language.
Isotonic regression on rows that the trees have not seen turns their output into probabilities.

A null text counts as empty and has a score like any other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, fresh_name, labelled_sample

LABELLED_ROWS = 20_000  # most labelled documents that the model is fitted on
STEM_LETTERS = 4
NEAR = 5  # words between a term and a pronoun that refer to each other

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves "
    "du dich dir dein deine deinen euch euer eure ihr "
    "tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)

# Signs and digits that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W_]+(?:[@$!*.][^\W_]+)*")


def text_features(text: str | None, words_known: frozenset[str], stems_known: frozenset[str]) -> list[float]:
    """Densities per word: terms, stems, different terms, terms near a pronoun, exclamations,
    other punctuation, obfuscated words, obfuscated terms; then the share of capitals."""
    text = text or ""
    words = WORD.findall(text.lower())
    count = max(len(words), 1)
    odd = [w for w in words if not w.isalpha()]
    hits = [i for i, w in enumerate(words) if w in words_known]
    stems = sum(w[:STEM_LETTERS] in stems_known for w in words)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    hidden = sum(w.translate(LOOKALIKES).replace("*", "").replace(".", "") in words_known for w in odd)
    marks = text.count("!") + text.count("?")
    return [
        len(hits) / count,
        stems / count,
        len({words[i] for i in hits}) / count,
        near / count,
        marks / count,
        sum(map(text.count, ".,;:-")) / count,
        len(odd) / count,
        hidden / count,
        sum(map(str.isupper, text)) / max(len(text), 1),
    ]


def features(text: Column, lexicon: list[str]) -> Column:
    """The features of a text column as `array<double>`; a term ending in * is a word beginning."""
    stems = frozenset(term[:-1] for term in lexicon if term.endswith("*"))
    words = frozenset(term for term in lexicon if not term.endswith("*"))

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py(), words, stems) for text in texts], pa.list_(pa.float64()))

    return compute(text)


def learn_lexicon(sample: DataFrame, text_column: str) -> list[str]:
    """Words and word beginnings that occur in toxic rows far more often than chance allows.

    All of them are kept; their number is bounded by that of the labelled rows, not of the corpus."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_column), F.lit(r"(\p{L}{3,})"), 1))
    stems = F.array_distinct(F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*"))))
    terms = sample.select("label", F.explode(F.concat(words, stems)).alias("term"))
    counted = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).filter("toxic >= 3")
    base = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base < 1:
        return []
    share = F.col("toxic") / F.col("n")
    evidence = F.col("toxic") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))
    ).otherwise(0)
    found = counted.withColumn("evidence", evidence).filter((share > 0.5) & (F.col("evidence") > 8))
    return [row.term for row in found.orderBy("term").select("term").collect()]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel | None
    levels: list[tuple[float, float]]  # calibrated probability at each output of the trees, ascending

    def score(self, df: DataFrame, text_column: str, output: str) -> DataFrame:
        """Add the probability that a text is toxic."""
        if self.trees is None:
            return df.withColumn(output, F.lit(self.levels[0][1]))
        raw, vector = fresh_name(df, "_raw"), fresh_name(df, "_features")
        trees = self.trees.copy().setFeaturesCol(vector).setRawPredictionCol(raw)
        trees = trees.setProbabilityCol("").setPredictionCol("")
        scored = trees.transform(df.withColumn(vector, array_to_vector(features(F.col(text_column), self.lexicon))))
        value = vector_to_array(F.col(raw))[1]
        return scored.withColumn(output, self._calibrated(value)).drop(raw, vector)

    def _calibrated(self, value: Column) -> Column:
        """Linear interpolation between the levels, constant outside them."""
        chain = F.when(value <= self.levels[0][0], F.lit(self.levels[0][1]))
        for (x0, y0), (x1, y1) in zip(self.levels, self.levels[1:]):
            chain = chain.when(value <= x1, y0 + (value - x0) * ((y1 - y0) / (x1 - x0)))
        return chain.otherwise(F.lit(self.levels[-1][1]))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> ToxicityModel:
    """Fit on at most LABELLED_ROWS rows of `labels` (id, `toxic` 0 or 1) and their documents.

    With fewer than two classes among them, every text gets the share of toxic rows, or 0 without any.
    """
    sample = cut_lineage(
        labelled_sample(documents.select(id_column, text_column), labels, "toxic", LABELLED_ROWS, id_column)
    )
    lexicon = learn_lexicon(sample, text_column)
    rows = cut_lineage(
        sample.select(
            F.col("label").cast("double").alias("label"),
            array_to_vector(features(F.col(text_column), lexicon)).alias("features"),
            (F.pmod(F.xxhash64(id_column, F.lit("calibration")), F.lit(4)) == 0).alias("calibrates"),
        ).coalesce(4)
    )
    classes = {(row.calibrates, row.label) for row in rows.select("calibrates", "label").distinct().collect()}
    if len({label for calibrates, label in classes if not calibrates}) < 2 or not any(c for c, _ in classes):
        return ToxicityModel(lexicon, None, [(0.0, rows.agg(F.avg("label")).first()[0] or 0.0)])
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1, checkpointInterval=-1).fit(
        rows.filter(~F.col("calibrates"))
    )
    held = trees.transform(rows.filter("calibrates")).select(
        "label", vector_to_array("rawPrediction")[1].alias("features")
    )
    isotonic = IsotonicRegression().fit(held)
    levels = dict(zip(isotonic.boundaries.toArray().tolist(), isotonic.predictions.toArray().tolist()))
    return ToxicityModel(lexicon, trees, sorted(levels.items()))


def drop_toxic(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of `documents` whose probability of being toxic is under one half."""
    score = fresh_name(documents, "_score")
    model = fit_toxicity(documents, labels, id_column, text_column)
    return model.score(documents, text_column, score).filter(F.col(score) < 0.5).drop(score)
