from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourlake.llm import crf, gru, language, quality, queries
from hourlake.llm.line_features import FEATURES, extract_line_features
from hourlake.llm.ragged import Ragged
from hourlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def assert_matches_numerical_gradient(gradients, loss_fn, weights):
    rng = np.random.default_rng(0)
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        loss_delta = loss_fn(weights | {name: value + step}) - loss_fn(
            weights | {name: value - step}
        )
        assert np.sum(gradients[name] * step) == pytest.approx(loss_delta / 2, rel=1e-4)


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 5, 8])
    labels = np.array([1, 0, 1, 1, 0, 0, 0, 1])
    features = rng.normal(size=(8, 3))
    initial_weights = {
        "emissions": rng.normal(size=3),
        "transitions": rng.normal(size=(2, 2)),
    }
    paths = np.array(list(product((0, 1), repeat=8)))
    non_start_indices = np.array([2, 3, 4, 6, 7])

    def compute_path_probs(weights):
        transition_scores = weights["transitions"][
            paths[:, non_start_indices - 1], paths[:, non_start_indices]
        ]
        exp_scores = np.exp(
            paths @ features @ weights["emissions"] + transition_scores.sum(axis=1)
        )
        return exp_scores / exp_scores.sum()

    beliefs = crf.forward_backward(
        features @ initial_weights["emissions"], initial_weights["transitions"], offsets
    )
    assert beliefs.marginals == pytest.approx(
        compute_path_probs(initial_weights) @ paths
    )
    observed_mask = (paths == labels).all(axis=1)
    gradients = crf.gradient(initial_weights, features, labels, offsets)
    assert_matches_numerical_gradient(
        gradients,
        lambda weights: -np.log(compute_path_probs(weights)[observed_mask][0]),
        initial_weights,
    )


def test_forward_backward_matches_sequential_message_passing_on_long_chains():
    rng = np.random.default_rng(2)
    offsets = np.cumsum([0, 256, 0, 257, 1, 5_000, 512, 0])
    emissions = rng.normal(0, 0.3, offsets[-1])
    transitions = np.array([[9.0, 0.5], [-1.0, 9.0]])
    emissions[[700, 2_000]] = 1e4, -1e4
    forward = emissions.copy()
    backward = emissions.copy()
    for start, end in pairwise(offsets):
        for step in range(1, end - start):
            forward[start + step] += crf._compute_message(
                forward[start + step - 1], transitions
            )
            backward[end - 1 - step] += crf._compute_message(
                backward[end - step], transitions.T
            )
    beliefs = crf.forward_backward(emissions, transitions, offsets)
    assert beliefs.forward == pytest.approx(
        forward
    ) and beliefs.backward == pytest.approx(backward)


def test_line_features():
    lines = extract_line_features(
        Ragged.of_bytes(pa.array(["AB AB 12 |\n\n x y z x y z.", "", "x y z x y z"]))
    )
    first, second, third = (dict(zip(FEATURES, row)) for row in lines.features)
    assert lines.offsets.tolist() == [0, 2, 2, 3]
    assert (
        first["capitals"],
        first["doubled_words"],
        first["words_without_letters"],
    ) == (4 / 7, 1 / 4, 2 / 4)
    assert (second["ends_sentence"], second["trigrams_repeated_in_text"]) == (1, 0)
    assert (third["words_repeated_in_line"], third["trigrams_repeated_in_text"]) == (
        3 / 6,
        2 / 6,
    )


def generate_corrupted_text(seed, num_words=80):
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


def test_quality_score_weights_lines_by_length_and_handles_edge_cases(spark):
    train_rows = [
        (n, generate_corrupted_text(n) if n % 3 else generate_text(n))
        for n in range(90)
    ] + [(90, None), (None, "x"), (1, generate_corrupted_text(1))]
    label_rows = [(n, int(n % 3 == 0)) for n in range(91)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (500, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, quality int")
    model = quality.fit(
        with_conflicting_columns(documents(spark, train_rows), "quality"),
        with_conflicting_columns(labels_df),
    )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 60_000),
        generate_corrupted_text(101),
        f"{generate_text(102, 900)}\n{generate_corrupted_text(103, 200)}",
        "a\n" * 50_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, [*enumerate(texts), (0, None)]))
    scores = dict(collect_tuples(quality.score(docs_df, model), "doc_id", "score"))
    clean_score, corrupted_score, mixed_score = (
        scores[len(EDGE_CASE_TEXTS) + n] for n in range(3)
    )
    assert [scores[n] for n in range(3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert corrupted_score < 0.05 and 0.6 < mixed_score < 0.85 and clean_score > 0.95
    assert quality.score(docs_df.limit(0), model).collect() == []
    untrained_model = quality.fit(docs_df.limit(0), labels_df)
    assert collect_tuples(
        quality.score(documents(spark, [(1, "a b")]), untrained_model), "score"
    ) == [(0.5,)]


def test_quality_score_equals_expected_fraction_of_high_quality_bytes(spark):
    text = f"{generate_text(1, 9)}\n{generate_corrupted_text(2, 5)}\n\nok\n{generate_text(3, 20)}"
    rng = np.random.default_rng(4)
    lines = extract_line_features(Ragged.of_bytes(pa.array([text])))
    mean = np.zeros(2 * len(FEATURES))
    design_matrix = quality._build_design_matrix(lines, mean, mean + 1)
    weights = {
        "emissions": rng.normal(0, 0.05, design_matrix.shape[1]),
        "transitions": rng.normal(size=(2, 2)),
    }
    paths = np.array(list(product((0, 1), repeat=len(design_matrix))))
    transition_scores = weights["transitions"][paths[:, :-1], paths[:, 1:]]
    exp_scores = np.exp(
        paths @ design_matrix @ weights["emissions"] + transition_scores.sum(axis=1)
    )
    expected = (
        exp_scores @ (paths @ lines.lengths) / exp_scores.sum() / lines.lengths.sum()
    )
    scored_df = quality.score(
        documents(spark, [(1, text)]), quality.QualityModel(weights, mean, mean + 1)
    )
    assert scored_df.first().score == pytest.approx(expected)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = collect_dicts(
        scores_df.join(
            queries.read_table(spark, sample_dir, "labels"), "doc_id"
        ).filter("held_out")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            >= 0.9
        )


def test_gru_backpropagation_matches_numerical_gradient():
    input_ids, _ = gru.segments(
        Ragged.of_bytes(pa.array(["hello wörld", "ab"])), width=7
    )
    labels = np.array([0, 0, 2])
    non_padding_mask = input_ids.T != gru.PADDING_ID
    initial_weights = {
        name: value.astype(float)
        for name, value in gru.init_weights(4, 3, np.random.default_rng(2)).items()
    }

    def compute_loss(weights):
        return -np.log(
            gru.position_probabilities(weights, input_ids)[:, labels, np.arange(3)][
                non_padding_mask
            ]
        ).mean()

    assert_matches_numerical_gradient(
        gru.gradient(initial_weights, input_ids, labels), compute_loss, initial_weights
    )


def test_gru_matches_bytewise_reference_implementation():
    weights = gru.init_weights(4, 3, np.random.default_rng(5))
    text = "Grüße aus dem Süden".encode()

    def iter_logits(segment: bytes, direction: int):
        state = np.zeros(4)
        for byte in segment:
            input_proj = weights["inputs"][:, 257 * direction + byte]
            hidden_proj = state @ weights["recurrent"][:, direction]
            reset_gate, update_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield weights["outputs"][direction] @ state

    logits = []
    for segment in (text[start : start + 8] for start in range(0, len(text), 8)):
        logits += map(
            np.add,
            iter_logits(segment, 0),
            reversed(list(iter_logits(segment[::-1], 1))),
        )
    exp_logits = np.exp(logits + weights["bias"].T)
    pooled_probs = gru.pooled_probabilities(
        weights, Ragged.of_bytes(pa.array([text])), width=8
    )
    assert pooled_probs[0] == pytest.approx(
        (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0), abs=1e-6
    )


def test_training_segments_are_sampled_across_entire_document(spark, monkeypatch):
    excerpts, original_segments = [], gru.segments
    monkeypatch.setattr(
        gru,
        "segments",
        lambda texts, width: excerpts.append(texts.values)
        or original_segments(texts, width),
    )
    docs_df = create_local_df(
        spark,
        [("".join(letter * 1_000 for letter in "abcde"), "aa")],
        "text string, lang string",
    )
    language.fit(docs_df, sample_segments=5, segment_bytes=3, steps=1)
    assert excerpts[0].tobytes() == b"aaabbbcccdddeee"


def test_gru_is_bidirectional_and_ignores_padding():
    weights = gru.init_weights(4, 3, np.random.default_rng(3))

    def get_middle_probs(text, width):
        return gru.position_probabilities(
            weights, gru.segments(Ragged.of_bytes(pa.array([text])), width)[0]
        )[1, :, 0]

    assert get_middle_probs("abc", 3) == pytest.approx(get_middle_probs("abc", 9))
    assert (
        get_middle_probs("xbc", 3)
        != pytest.approx(get_middle_probs("abc", 3))
        != get_middle_probs("abx", 3).tolist()
    )


def test_language_prediction_pools_full_text_and_marks_edge_cases_undetermined(spark):
    train_rows = [
        (generate_text(n, 30, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    train_rows += [(None, "aa"), ("", "zz"), ("x", None), train_rows[0]]
    model = language.fit(
        with_conflicting_columns(
            create_local_df(spark, train_rows, "text string, lang string")
        ),
        steps=60,
    )
    expected = {
        generate_text(99, 12, lang): lang for lang in SYLLABLES
    } | dict.fromkeys([None, "", " \n", "12 + 3!"], "und")
    expected[generate_text(1, 3_000, "aa") + generate_text(2, 30_000, "bb")] = "bb"
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2), "lang_pred"
    )
    rows = collect_dicts(language.predict(docs_df, model))
    assert model.languages == tuple(SYLLABLES) and len(rows) == 2 * len(expected)
    assert all(
        row["lang_pred"] == expected[row["text"]] and 0 <= row["score"] <= 1
        for row in rows
    )
    assert set(
        collect_tuples(
            language.predict(docs_df, language.fit(docs_df.limit(0))),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
    assert language.predict(docs_df.limit(0), model).collect() == []


def test_language_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        held_out_df.select(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )
