"""Learned rules and scores on held-out rows, quote linking, and the corpus pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import jobs, quality_rules, quotes
from tripmart.llm.common import read_table


def test_text_counts():
    text = "a b c d e\nx a b c d e #1\n\na b c d e\n \tÉ!"
    counts = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text)))
    assert counts["n_words"] == 18 and counts["word_chars"] == 20 and counts["n_symbols"] == 1
    assert counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 15 and counts["n_upper"] == 1
    assert set(quality_rules.count_text(None)) == {0}


def test_rules_recover_a_known_rule():
    random = np.random.default_rng(1)
    rows = {name: random.random(4000) for name in quality_rules.FEATURES}
    poor = (rows["capitals"] > 0.7) & (rows["words"] <= 0.5)
    rules = quality_rules.learn_rules({k: v[:3000] for k, v in rows.items()}, poor[:3000])
    held = {k: v[3000:] for k, v in rows.items()}
    found = np.any([quality_rules._covered(rule, held) for rule in rules], axis=0)
    assert (found == poor[3000:]).mean() > 0.97


def test_held_out_quality_and_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    scored = jobs.score_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.97 and scored.score.between(0, 1).all()
    learned = F.col("doc_id") % 3 != 0
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), labels.filter(learned))
    judged = judged.join(labels.filter(~learned), "doc_id").filter("not base_failed").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.97


def test_quotes_become_threads(spark):
    first, second = "Shall we meet on Tuesday to discuss the plan for the bridge?", "Yes,\nat noon."  # made up
    messages = [
        (1, first), (2, f"{second}\nOn Monday Ann wrote:\n> {first}"), (3, f"Fine.\n> Yes,\n> at  NOON.\n>> {first}"),
        (4, f"> {first}\nI cannot."), (5, None), (6, "> never sent\nWhat?"), (None, "no id"),
    ]
    found = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    threads = {row.message_id: (row.thread_id, row.parent_id, row.depth) for row in found}
    assert threads == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0), None: (None, None, 0)}
    assert {row.message_id: row.text for row in found}[2] == second


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_root, tmp_path, scale):
    docs = read_table(spark, f"{data_root}/{scale}", "documents").withColumn("n_words", F.lit("clash"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), f"{data_root}/{scale}").count() == 0, name
        stage(spark, docs, f"{data_root}/{scale}").write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
