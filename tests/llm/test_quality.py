import re
from random import Random

import numpy as np

from cinderwatch.llm import queries, queries_sql
from cinderwatch.llm.quality import THRESHOLDS, Threshold, evaluate_quality
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def test_counts_match_reference_sql(spark, small_data, run_sql, tmp_path):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "#\n\n"], [9, 4, 2, 1], k=size))
        for size in range(120)
    ]
    sample_texts = [
        text for _, text, *_ in collect_rows(queries.documents(spark, small_data))
    ]
    edge_cases = ["a " * 8, "a " * 9, "x y z " * 20_000, "a\r\na\n \n \na"]
    docs_df = documents(
        spark, [*repetitive_texts, *edge_cases, *sample_texts, *EDGE_CASE_ROWS]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    quality_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_same_rows(
        quality_df.drop("kept", "failed_rules"),
        run_sql(queries_sql.QUALITY_COUNTS, documents=docs_df),
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    words = prose(Random(2), 100).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    # Each text deliberately violates only the rule named by its key. The empty key is the passing baseline.
    texts_by_rule = {
        "": "\n".join(lines),
        "n_words": " ".join(words[:19]),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words
        ),
        "symbol_ratio": " ".join(words) + "#" * 21,
        "letter_word_ratio": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(words)
        ),
        "capital_word_ratio": " ".join(words).upper(),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "dup_line_ratio": "\nhome\nmenu\nlogin\n".join(lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "…\n".join(lines),
        "repeat_word_ratio": " ".join(words + words[:20]),
    }
    assert texts_by_rule.keys() == {"", *(rule.measure for rule in THRESHOLDS)}
    quality_df = evaluate_quality(documents(spark, texts_by_rule.values())).select(
        "failed_rules", "kept"
    )
    assert collect_rows(quality_df) == [(rule, not rule) for rule in texts_by_rule]


def test_supports_custom_stop_words_and_inclusive_thresholds(spark):
    docs_df = documents(
        spark,
        [
            "i " * num_stop_words + "x " * (10 - num_stop_words)
            for num_stop_words in (2, 3, 7, 8)
        ],
    )
    quality_df = evaluate_quality(
        docs_df, [Threshold("stop_word_ratio", 0.3, 0.7)], {"i"}
    )
    assert [row.kept for row in quality_df.collect()] == [False, True, True, False]


def test_rejects_empty_texts_and_handles_empty_input(spark):
    quality_df = evaluate_quality(documents(spark, [None, ""])).select(
        "n_words", "mean_word_length", "kept", "`a.b`"
    )
    assert collect_rows(quality_df) == [(0, 0.0, False, "theirs")] * 2
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_filtering_is_single_pass_and_splits_each_text_once(spark, small_data, capsys):
    evaluate_quality(queries.documents(spark, small_data)).where("kept").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python", plan)
        and plan.count("regexp_extract_all(coalesce(text") <= 2
    )


def test_quality_filter_agrees_with_sample_labels(spark, medium_data):
    labels_df = spark.read.parquet(queries.table_path(medium_data, "labels"))
    quality_df = (
        queries.quality_verdicts(spark, medium_data)
        .where("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    is_kept, is_high_quality = np.array(
        collect_rows(quality_df.select("kept", "quality")), bool
    ).T
    assert (
        is_kept[is_high_quality].mean() >= 0.99
        and is_kept[~is_high_quality].mean() <= 0.05
    )
