import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.llm import toxicity
from landfall.llm.kneser_ney import fit_class_models
from landfall.llm.queries import toxicity_report
from landfall.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_CONF, settings

# Synthetic placeholders for abusive words.
INSULTS = ["grobble", "snarf", "blätherskite"]


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for pos in range(0, n_words, 25):
        words[pos] = rng.choice(INSULTS) + rng.choice(["", "!", ","])
    return " ".join(words[::-1])


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, is_toxic boolean")


def score_texts(spark, texts, model):
    """Return each text's score, asserting that duplicates score equally and conflicting columns are preserved."""
    df = documents(spark, [*enumerate(texts)] * 2)
    df = with_conflicting_columns(df, "digest", "evidence", "toxicity")
    scored_rows = sorted(score_toxicity(df, model).drop("text").collect())
    assert scored_rows[0::2] == scored_rows[1::2] and all(
        map(keeps_clashing_columns, scored_rows)
    )
    return [row.toxicity for row in scored_rows[0::2]]


def test_probabilities_sum_to_one_and_unseen_bigrams_back_off_across_classes(spark):
    rows = [
        (0, 1, 5, 1, 0),
        (1, 1, 9, 4, 0),
        (1, 2, 0, 2, 0),
        (2, 2, 0, 1, 0),
        (3, 2, 0, 1, 0),
    ]
    counts_df = spark.createDataFrame(
        rows, "first long, second long, a long, b long, c long"
    )
    language_model = fit_class_models(
        counts_df, spark.range(5).toDF("token"), discount=0.75
    )
    models = language_model.as_arrays(pa.array(range(5)))
    all_bigrams = np.divmod(np.arange(25), 5)
    tables = [
        np.exp(model.log_probabilities(*all_bigrams)).reshape(5, 5) for model in models
    ]
    assert all(table.sum(axis=1) == pytest.approx(np.ones(5)) for table in tables)
    assert tables[0][1, 2] == pytest.approx(0.75 / 9 * 0.75 / 2 * 4 / 10)
    assert tables[0][1, 2] == pytest.approx(4 * tables[0][1, 4])


def test_classifies_unseen_texts_of_varying_length(spark, as_if_large):
    rows = [(generate_toxic_text(seed, 100), True) for seed in range(30)]
    rows += [(generate_text(seed, 100), False) for seed in range(100, 300)]
    rows += [rows[0], (None, True), ("", False), (generate_toxic_text(50, 100), None)]
    model = train_toxicity(create_labelled_df(spark, rows))
    toxic_texts = [
        generate_toxic_text(1000, 10),
        generate_toxic_text(1001, 300).upper(),
        generate_toxic_text(1002, 200_000),
    ]
    non_toxic_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1003, 300),
        generate_text(1004, 200_000),
    ]
    scores = score_texts(spark, toxic_texts + non_toxic_texts, model)
    assert all(0.7 <= score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.3 for score in scores[3:]) and scores[3:5] == [0, 0]
    assert score_texts(spark, [], model) == []


def test_flags_adjacent_and_repeated_insults_when_trained_on_isolated_ones(spark):
    rows = [(generate_toxic_text(seed, 100), True) for seed in range(30)]
    rows += [(generate_text(seed, 100), False) for seed in range(100, 300)]
    model = train_toxicity(create_labelled_df(spark, rows))
    texts = [" ".join(INSULTS), " ".join(INSULTS * 17), f"{INSULTS[0]} " * 50]
    texts.append(f"{generate_text(1000, 50)} {texts[1]}")
    assert min(score_texts(spark, texts, model)) >= 0.7


def test_discounts_each_distinct_bigram_once_across_partitions(spark):
    rows = [(f"snarf word{n % 10}", True) for n in range(80)]
    rows += [(f"word{n % 10}", False) for n in range(80)]
    language_model = train_toxicity(
        create_labelled_df(spark, rows).repartition(4)
    ).language
    token_row = language_model.tokens.rows.where("string(token) = 'snarf'").first()
    bigram_row = language_model.pairs.rows.where(
        "string(first) = 'snarf' AND string(second) = '*'"
    ).first()
    assert token_row.backoff.toxic == pytest.approx(0.75 * 10 / 80)
    assert bigram_row.kept.toxic == pytest.approx(80 - 0.75 * 10)


def test_learns_rare_insults_in_low_resource_language_without_fitting_noise(spark):
    # Synthetic insults, each of which appears in only four toxic texts.
    rare_insults = [f"zoquete{i}" for i in range(12)] * 2
    rows = [(generate_toxic_text(seed, 100), True) for seed in range(40)]
    rows += [
        (" ".join([generate_text(50 + n, 100), *rare_insults[n : n + 4]]), True)
        for n in range(12)
    ]
    rows += [(generate_text(seed, 100), False) for seed in range(100, 400)]
    model = train_toxicity(create_labelled_df(spark, rows))
    vocabulary = {row.token.decode() for row in model.vocabulary.rows.collect()}
    unseen_text = " ".join(
        f"{generate_text(1000 + n, 20)} {rare_insults[n]}" for n in range(0, 12, 2)
    )
    toxic_score, *non_toxic_scores = score_texts(
        spark, [unseen_text, *(generate_text(2000 + n, 100) for n in range(20))], model
    )
    assert toxic_score >= 0.7 and max(non_toxic_scores) < 0.3
    # Even the lowest significance threshold selects only 1 in 40 of the 5000 neutral words by chance.
    assert {*rare_insults, *INSULTS} <= vocabulary and len(vocabulary) < 5000 / 40


def test_threshold_tuned_on_few_labels_does_not_reduce_recall(
    spark, sample_dir, monkeypatch
):
    toxic_ids = {
        label["doc_id"]
        for label in read_table_rows(sample_dir, "labels")
        if label["toxic"]
    }

    def get_true_positives():
        report_df = toxicity_report(spark, sample_dir).where(
            "held_out AND predicted = 1"
        )
        return toxic_ids & set(collect_by_id(report_df))

    tuned_true_positives = get_true_positives()
    monkeypatch.setattr(toxicity, "_THRESHOLDS", [max(toxicity._THRESHOLDS)])
    assert tuned_true_positives >= get_true_positives()


def test_respects_explicit_significance_threshold(spark):
    rows = [("snarf", True)] * 20 + [("grobble", True)] * 4 + [("hello", False)] * 100
    for threshold, rare_tokens in ((10, {"grobble"}), (20, set())):
        vocabulary = train_toxicity(
            create_labelled_df(spark, rows), min_significance=threshold
        ).vocabulary
        tokens = {row.token.decode() for row in vocabulary.rows.collect()}
        assert tokens == {"snarf", "hello", *rare_tokens}


def test_keeps_all_discriminative_words_and_join_scores_match_broadcast(spark):
    slang = [f"grobble{i}" for i in range(3000)]
    rows = [
        (" ".join([generate_toxic_text(seed, 100), *slang[seed % 3 :: 3]]), True)
        for seed in range(30)
    ]
    rows += [(generate_text(seed, 100), False) for seed in range(100, 300)]
    texts = [
        f"{generate_text(n, 300)} {' '.join(slang[:n:3])}" for n in range(0, 3000, 150)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_toxic_text(1, 200_000)]
    model = train_toxicity(create_labelled_df(spark, rows))
    assert set(slang) <= {row.token.decode() for row in model.vocabulary.rows.collect()}
    broadcast_scores = score_texts(spark, texts, model)
    assert (
        any(0.1 < score < 0.9 for score in broadcast_scores)
        and score_texts(spark, [], model) == []
    )
    with settings(spark, LARGE_INPUT_CONF):
        join_scores = score_texts(
            spark, texts, train_toxicity(create_labelled_df(spark, rows))
        )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-9)


def test_excludes_words_with_small_effect_size_on_large_training_set(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 = 0 AS is_toxic", "id div 2 % 100 AS percentile"
    )
    doc_percentages = {
        "often": (55, 45),
        "grobble": (5, 0),
        "thanks": (2, 10),
        "always": (100, 100),
    }
    word_exprs = (
        f"if(percentile < if(is_toxic, {a}, {b}), '{w}', '')"
        for w, (a, b) in doc_percentages.items()
    )
    df = df.selectExpr(f"concat_ws(' ', {', '.join(word_exprs)}) AS text", "is_toxic")
    vocabulary = train_toxicity(df).vocabulary.rows.collect()
    assert {row.token.decode() for row in vocabulary} == {"grobble", "thanks"}


def test_saturated_prefilter_does_not_change_scores(spark, monkeypatch):
    slang = " ".join(f"snarf{i}" for i in range(50))
    rows = [(f"{generate_toxic_text(seed, 100)} {slang}", True) for seed in range(30)]
    rows += [(generate_text(seed, 100), False) for seed in range(100, 300)]
    model = train_toxicity(create_labelled_df(spark, rows))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_toxic_text(n, n)} {generate_text(n, 100)}"
            for n in range(0, 500, 50)
        ),
    ]
    scores = score_texts(spark, texts, model)
    monkeypatch.setattr(toxicity, "_MAX_SIEVE_SLOTS", 1)
    with settings(spark, LARGE_INPUT_CONF):
        assert score_texts(spark, texts, model) == pytest.approx(scores, rel=1e-9)


@pytest.mark.parametrize(
    "rows, expected", [([], 1 / 2), ([("all is well", False)] * 8, 1 / 10)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, expected):
    model = train_toxicity(create_labelled_df(spark, rows))
    assert score_texts(spark, ["one", generate_text(1, 50)], model) == pytest.approx(
        [expected] * 2, abs=1e-3
    )


def test_toxicity_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    report = collect_by_id(toxicity_report(spark, sample_dir))
    labels = read_table_rows(sample_dir, "labels")
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in report.items()
    )
    held_out = [label for label in labels if report[label["doc_id"]][0]]
    outcomes = [(label["toxic"], report[label["doc_id"]][2]) for label in held_out]
    assert (
        outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count((0, 1)) <= 1
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_by_id(toxicity_report(spark, str(tmp_path))) == report
