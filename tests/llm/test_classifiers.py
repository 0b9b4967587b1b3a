"""Test the toxicity and language classifiers for held-out accuracy and edge-case handling."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    generate_text,
    collect_results,
    with_edge_case_rows,
)
from tests.support import frame
from txnrisk.llm.corpus import draw
from txnrisk.llm.language import identify_languages, train_languages
from txnrisk.llm.texts import to_code_points, hash_ngrams
from txnrisk.llm.toxicity import score_toxicity, train_toxicity

# Synthetic insults, and syllables for synthetic languages, one of which uses two scripts.
INSULTS = ["grubwit", "snarkface", "dolthead"]
LANGUAGE_SYLLABLES = [
    ("aa", ["ka", "lo", "mi", "ne", "tu"]),
    ("bb", ["ak", "ol", "mü", "en", "ut"]),
    ("bb", ["да", "ли", "мо", "ре", "ту"]),
]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([insult, insult.upper(), f"{insult}s!"]),
        )
    return " ".join(words)


def make_toxic_labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", rows)


@pytest.mark.parametrize("max_fit_rows", [10_000, 200])
def test_detects_insults_anywhere_in_held_out_texts(spark, max_fit_rows):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 4 else generate_toxic_text(doc_id),
        )
        for doc_id in range(500)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 1),
        (None, 1),
        (401, None),
        (9001, 0),
    ]
    long_rows = [
        (600, f"{generate_text(1, 250_000)} {generate_toxic_text(600)}"),
        (601, generate_text(1, 250_000)),
    ]
    docs = documents(spark, with_edge_case_rows([*rows, *long_rows]))
    model = train_toxicity(
        docs, make_toxic_labels(spark, labels), max_fit_rows=max_fit_rows
    )

    actual = collect_results(
        score_toxicity(docs, model), "doc_id", "score", "predicted"
    )
    assert len(actual) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    predictions = {doc_id: predicted for doc_id, _, predicted in actual}
    held_out_ids = [*range(400, 500), 600, 601, 9001, 9002]
    assert [doc_id for doc_id in held_out_ids if predictions[doc_id]] == [
        *range(400, 500, 4),
        600,
    ]


def predict_unseen_toxic_ids(spark, model):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 4 else generate_toxic_text(doc_id),
        )
        for doc_id in range(9000, 9100)
    ]
    predictions = collect_results(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    )
    return [doc_id for doc_id, predicted in predictions if predicted]


def test_exact_duplicates_do_not_dominate_toxicity_training(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 4 else generate_toxic_text(doc_id),
        )
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, f"grubwit {generate_text(0, 300, 'bcdfghjpqwxyz')}")
        for doc_id in [*range(400, 1000, 4), *[400] * 50]
    ]
    labels = make_toxic_labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    assert predict_unseen_toxic_ids(
        spark, train_toxicity(documents(spark, rows), labels)
    ) == [*range(9000, 9100, 4)]


def test_near_duplicates_do_not_dominate_toxicity_training(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 4 else generate_toxic_text(doc_id),
        )
        for doc_id in range(400)
    ]
    # 300 copies of a synthetic toxic text, each with a different numeric suffix.
    rows += [
        (doc_id, f"grubwit {generate_text(0, 300, 'bcdfghjpqwxyz')} {doc_id}")
        for doc_id in range(400, 1600, 4)
    ]
    labels = make_toxic_labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    assert predict_unseen_toxic_ids(
        spark, train_toxicity(documents(spark, rows), labels)
    ) == [*range(9000, 9100, 4)]


def test_toxicity_model_is_independent_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 4 else generate_toxic_text(doc_id),
        )
        for doc_id in range(200)
    ]
    labels = make_toxic_labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    first_model, second_model = (
        train_toxicity(documents(spark, rows).repartition(n_partitions), labels)
        for n_partitions in (1, 7)
    )
    assert all(map(np.array_equal, first_model, second_model))


def test_minority_class_is_represented_in_small_sample(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 100 else generate_toxic_text(doc_id),
        )
        for doc_id in range(3000)
    ]
    labels = make_toxic_labels(
        spark, [(doc_id, int(doc_id % 100 == 0)) for doc_id, _ in rows]
    )
    model = train_toxicity(documents(spark, rows), labels, max_fit_rows=50)
    assert predict_unseen_toxic_ids(spark, model) == [*range(9000, 9100, 4)]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    docs = documents(
        spark, [(1, generate_text(1, 50)), (2, None), (3, generate_toxic_text(3))]
    )
    scored_df = score_toxicity(
        docs, train_toxicity(docs, make_toxic_labels(spark, labels))
    )
    assert [
        predicted
        for _, predicted in set(collect_results(scored_df, "score", "predicted"))
    ] == [verdict]


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    def make_row(doc_id, n_words=60):
        lang, syllables = LANGUAGE_SYLLABLES[doc_id % 3]
        return doc_id, generate_text(doc_id, n_words, syllables), lang

    edge_cases = [
        (None, *make_row(0)[1:]),
        make_row(1),
        (700, None, "aa"),
        (701, "12 34", "digits"),
        (702, "qux", None),
    ]
    model = train_languages(
        documents(spark, [*map(make_row, range(300)), *edge_cases], ", lang string"),
        max_fit_rows=60,
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1

    known_rows = [
        *(make_row(doc_id, 120) for doc_id in range(300, 360)),
        make_row(361, 250_000),
        (None, *make_row(3, 120)[1:]),
    ]
    non_alpha_rows = [
        (doc_id, text, "und") for doc_id, text in enumerate([None, "", " 12 ½ … 🙂"])
    ]
    unknown_rows = [(5, generate_text(5, 60, ["漢", "字", "qz", "xw"]), "und")]
    result_df = identify_languages(
        documents(
            spark, [*known_rows, *non_alpha_rows, *unknown_rows], ", lang string"
        ),
        model,
    )
    for doc_id, lang, predicted_lang, nearest_lang, score in collect_results(
        result_df, "doc_id", "lang", "language", "nearest_lang", "score"
    ):
        assert predicted_lang == lang and 0 <= score <= 1
        assert (nearest_lang == "und") == (score == 0) == (doc_id in range(3))


def test_training_sample_covers_each_script_despite_duplicate_rows(spark):
    def make_row(doc_id):
        lang, syllables = LANGUAGE_SYLLABLES[1 + doc_id % 2]
        return doc_id, generate_text(doc_id, 120, syllables), lang

    rows = list(map(make_row, range(100)))
    first_sampled_id = (
        documents(spark, rows, ", lang string")
        .orderBy(draw("doc_id", "text"))
        .first()["doc_id"]
    )
    model = train_languages(
        documents(spark, [*rows, *[rows[first_sampled_id]] * 50], ", lang string"),
        max_fit_rows=40,
    )
    result_df = identify_languages(
        documents(spark, map(make_row, range(100, 120)), ", lang string"), model
    )
    assert min(collect_results(result_df, "score")) > (0.8,)


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some text", None)], ", lang string")
    assert collect_results(
        identify_languages(docs, train_languages(docs)), "language", "score"
    ) == [("und", 0.0)]


def test_hashes_each_ngram_of_long_text_once():
    hashes = np.concatenate(
        list(hash_ngrams(to_code_points("ab" * 600_000), range(2, 4), 20))
    )
    assert sorted(np.unique(hashes, return_counts=True)[1]) == [
        1,
        1,
        1,
        1,
        599_999,
        599_999,
        599_999,
        600_000,
    ]
