"""Quality rules that are learned from labelled documents and stay readable.

Statistics of each text are compared with thresholds. A rule is a conjunction of such comparisons
that marks poor documents. Rules are learned by sequential covering: one rule is grown on part of
the labelled rows, condition by condition, then pruned on the others, and the rows it covers are
removed before the next. The ordered list becomes one conditional Spark expression.

A null text has no words. Documents that no rule rejects are kept, so an empty label table rejects
nothing beyond the fixed limits.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import fresh_name, labelled_sample

LABELLED_ROWS = 20_000  # most labelled documents that the rules are learned from
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct", "n_upper", "n_marks", "longest_run",
)
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "exclamations_per_word": "n_marks / greatest(n_words, 1)",
    "longest_run": "longest_run / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def count_text(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text. Words are separated by ASCII white space, lines by line feeds."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().strip()]
    grams = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(grams)) < len(grams):
        counts, covered = Counter(grams), 0
        for at, gram in enumerate(grams):
            if counts[gram] > 1:
                repeated += at + WINDOW - max(covered, at)
                covered = at + WINDOW
    run = longest = 0
    previous = None
    for word in words:
        run = run + 1 if word == previous else 1
        longest, previous = max(longest, run), word
    return (
        len(words),
        len(text) - sum(map(text.count, "\t\n\v\f\r ")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(set(words)),
        len(text) - len(text.translate(UPPER)) if text.isascii() else sum(map(str.isupper, text)),
        text.count("!") + text.count("?"),
        longest,
    )


UPPER = dict.fromkeys(range(ord("A"), ord("Z") + 1))


def text_counts(text: Column) -> Column:
    """Struct of COUNTS."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        rows = [count_text(text.as_py()) for text in texts]
        columns = zip(*rows) if rows else [()] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(COUNTS))

    return count(text)


def feature(name: str, counts: str) -> Column:
    """A feature computed from the struct column `counts`."""
    return F.expr(re.sub("|".join(COUNTS), rf"`{counts}`.\g<0>", FEATURES[name]))


@dataclass(frozen=True)
class Condition:
    """Comparison of a feature with a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.threshold if self.above else rows[self.feature] <= self.threshold

    def column(self, counts: str) -> Column:
        value = feature(self.feature, counts)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covered(rule: list[Condition], rows: dict[str, np.ndarray]) -> np.ndarray:
    found = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        found &= condition.holds(rows)
    return found


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, conditions: int, steps: int) -> list[Condition]:
    """Add the comparison that gains most information on the poor rows until only those are left."""
    rule: list[Condition] = []
    inside = np.ones(len(poor), bool)
    while len(rule) < conditions and poor[inside].sum() and not poor[inside].all():
        share = np.log2(poor[inside].mean())
        best, choice = 1e-9, None
        for feature, values in rows.items():
            own, own_poor = values[inside], poor[inside]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, steps), method="lower"))[:-1]:
                high = own > threshold
                for above, part in ((True, high), (False, ~high)):
                    hits = own_poor[part].sum()
                    gain = hits * (np.log2(hits / part.sum()) - share) if hits else 0
                    if gain > best:
                        best, choice = gain, Condition(feature, above, float(threshold))
        if choice is None:
            break
        rule.append(choice)
        inside &= choice.holds(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.8, most_rules: int = 12,
    conditions: int = 4, steps: int = 40, attempts: int = 8, seed: int = 7,
) -> list[list[Condition]]:
    """Ordered rules that mark poor rows, each right for `least_precision` of unseen rows it covers.

    A rule that falls short is tried again on another split, up to `attempts` times in all.
    """
    rules: list[list[Condition]] = []
    random = np.random.default_rng(seed)
    while len(rules) < most_rules and poor.sum() >= 3 and attempts:
        grow = random.random(len(poor)) < 2 / 3
        growing, pruning = ({k: v[part] for k, v in rows.items()} for part in (grow, ~grow))
        rule = _grow(growing, poor[grow], conditions, steps)

        def worth(length: int) -> float:
            hits = poor[~grow][_covered(rule[:length], pruning)]
            return hits.sum() / (len(hits) + 1)  # a rule that covers few unseen rows has little proof

        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        if not rule or worth(len(rule)) < least_precision:
            attempts -= 1
            continue
        rules.append(rule)
        rest = ~_covered(rule, rows)
        rows, poor = {k: v[rest] for k, v in rows.items()}, poor[rest]
    return rules


def rules_from_labels(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> list[list[Condition]]:
    """Learn rules for `quality` 0 from at most LABELLED_ROWS labelled documents."""
    sample = labelled_sample(documents.select(id_column, text_column), labels, "quality", LABELLED_ROWS, id_column)
    counts = sample.select("label", text_counts(F.col(text_column)).alias("counts"))
    table = counts.select("label", *[feature(name, "counts").alias(name) for name in FEATURES]).toPandas()
    table = table.sort_values(list(table.columns))
    return learn_rules({name: table[name].to_numpy(float) for name in FEATURES}, table["label"].to_numpy() == 0)


def first_rule(rules: list[list[Condition]], counts: str) -> Column:
    """Number of the first rule that the struct column `counts` meets, from 1; null if none does."""
    chain = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        chain = chain.when(reduce(and_, [condition.column(counts) for condition in rule]), F.lit(number))
    return chain


def fixed_limits(counts: str) -> Column:
    """Whether a text fails in any case: under 10 words, or over a fifth of them in repeated windows."""
    words, repeated = F.col(f"`{counts}`.n_words"), F.col(f"`{counts}`.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def judge_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All rows of `documents` with COUNTS, `base_failed`, `rule` and `kept`, without their text.

    Columns of these names are replaced.
    """
    rules = rules_from_labels(documents, labels, id_column, text_column)
    added = {*COUNTS, "base_failed", "rule", "kept", text_column.lower()}
    others = [f"`{c}`" for c in documents.columns if c.lower() not in added]
    counts = fresh_name(documents, "_counts")
    return (
        documents.withColumn(counts, text_counts(F.col(text_column)))
        .select(*others, f"{counts}.*", fixed_limits(counts).alias("base_failed"), first_rule(rules, counts).alias("rule"))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of `documents` that the fixed limits and the learned rules accept."""
    rules = rules_from_labels(documents, labels, id_column, text_column)
    counts = fresh_name(documents, "_counts")
    counted = documents.withColumn(counts, text_counts(F.col(text_column)))
    return counted.filter(~fixed_limits(counts) & first_rule(rules, counts).isNull()).drop(counts)
