"""Tests for the context-window language model and document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from rootzone.llm import queries, scoring, training, window_network
from rootzone.llm.scoring import LanguageModel, score_documents, train_model, word_codes
from rootzone.llm.training import TrainingConfig
from rootzone.llm.window_network import NUM_CODES, DIGIT_RADICES, BOUNDARY_CODE
from tests.compare import assert_same_rows
from tests.llm import brute_force, made_up

VOCABULARY = [f"word{i}" for i in range(200)]


def generate_markov_words(rng: random.Random, length: int) -> list[str]:
    """Sample words from a Markov chain with three successors per word, mixing in rare names."""
    state, words = rng.randrange(200), []
    for _ in range(length):
        state = (7 * state + rng.randrange(3)) % 200
        words.append(
            VOCABULARY[state] if rng.random() < 0.9 else f"Name{rng.randrange(6000)}"
        )
    return words


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [
        (doc_id, " ".join(generate_markov_words(rng, 200))) for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    config = TrainingConfig(first_shard_words=60_000, epochs=2)
    return train_model(made_up.documents(spark, corpus), config)


def make_random_network() -> tuple:
    rng = np.random.default_rng(0)
    weights = window_network.initial_weights(2, 4, 5, 0)
    tree = window_network.build_code_tree(rng.integers(0, 9, NUM_CODES), 5)
    return weights.filled_with(rng.normal(0, 0.5, len(weights.flat()))), tree


def make_reference_scorer(model: LanguageModel, texts: list[str]):
    """Build a word-by-word reference scorer that reuses only the model's weights and signs."""

    def tokenize(text: str | None) -> list[str]:
        return brute_force.split_words(brute_force.lower(text))

    def encode(words) -> list[int]:
        return word_codes(pa.array(list(words), pa.binary())).tolist()

    word_counts = Counter(word for text in texts for word in tokenize(text))
    code_counts = np.zeros(NUM_CODES)
    words_per_code = Counter(encode(word_counts))
    np.add.at(code_counts, encode(word_counts), list(word_counts.values()))
    embedding, hidden_weights, bias, output_weights = (
        param.astype(float) for param in model.weights
    )

    def score(text: str | None) -> float:
        words, log_prob = tokenize(text), 0.0
        padded = [
            BOUNDARY_CODE,
            BOUNDARY_CODE,
            *encode(words),
            BOUNDARY_CODE,
            BOUNDARY_CODE,
        ]
        for position, word in enumerate(words):
            context = padded[position : position + 5]
            code = context.pop(2)
            inputs = [
                embedding[c]
                + embedding[BOUNDARY_CODE + 1 + c * DIGIT_RADICES[0] // NUM_CODES]
                for c in context
            ]
            hidden = np.maximum(np.concatenate(inputs) @ hidden_weights + bias, 0)
            width = NUM_CODES
            offset = 0
            for radix, digit in zip(DIGIT_RADICES, model.tree, strict=True):
                prefix, remainder = divmod(code, width)
                subtree_counts = (
                    code_counts[prefix * width : (prefix + 1) * width].reshape(
                        radix, -1
                    )
                    + 0.1
                )
                scores = output_weights[offset : offset + radix] @ (
                    hidden * digit.signs[prefix]
                )
                odds = (
                    subtree_counts.sum(axis=1) * np.clip(1 + scores / 16, 0.25, 4) ** 16
                )
                width, offset = width // radix, offset + radix
                log_prob += math.log(odds[remainder // width] / odds.sum())
            log_prob += math.log(
                (word_counts[word] + 1) / (code_counts[code] + words_per_code[code] + 1)
            )
        return log_prob

    return score


def test_code_probabilities_sum_to_one():
    windows = np.insert(
        np.tile([5, BOUNDARY_CODE, 77, 40_000], (NUM_CODES, 1)),
        2,
        np.arange(NUM_CODES),
        axis=1,
    )
    log_probs = window_network.log_probabilities(*make_random_network(), windows)
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng, (weights, tree) = np.random.default_rng(1), make_random_network()
    sequences = rng.choice(
        [*rng.integers(0, NUM_CODES, 9), 1, 2, BOUNDARY_CODE], (6, 9)
    )
    embedding_indices, grads = window_network.gradient(weights, tree, sequences)
    embedding_grad = np.zeros_like(weights.embedding)
    embedding_grad[embedding_indices] = grads.embedding
    for name, grad in grads._replace(embedding=embedding_grad)._asdict().items():
        param, delta = getattr(weights, name), rng.normal(0, 1e-6, grad.shape)
        weights_minus, weights_plus = (
            weights._replace(**{name: param + step}) for step in (-delta, delta)
        )
        log_probs = [
            window_network.log_probabilities(w, tree, sequences).sum()
            for w in (weights_minus, weights_plus)
        ]
        assert (log_probs[0] - log_probs[1]) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        ), name


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(1)
    texts = [generate_markov_words(rng, 60) for _ in range(50)]
    texts += [rng.sample(text, len(text)) for text in texts]
    docs = made_up.documents(spark, list(enumerate(map(" ".join, texts))))
    perplexities = [
        row.pseudo_perplexity
        for row in score_documents(docs, model).sort("doc_id").collect()
    ]
    assert max(perplexities[:50]) < min(perplexities[50:])


def test_word_counts_cover_entire_corpus(model, corpus):
    words = [word for _, text in corpus for word in text.lower().split()]
    counts = [row["count"] for row in model.counts.collect()]
    assert len(counts) == len(set(words)) > 4000 and sum(counts) == len(words)


@pytest.mark.parametrize("carried_words", [0, 300, 2**16])
def test_document_score_is_sum_of_word_log_probs(
    spark, model, corpus, monkeypatch, carried_words
):
    monkeypatch.setattr(scoring, "CARRIED_WORDS", carried_words)
    reference_scorer = make_reference_scorer(model, [text for _, text in corpus])
    rows = [
        *corpus[:10],
        *made_up.make_edge_case_rows(2000, corpus[10][1]),
        (3000, corpus[11][1] * 40),
    ]
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    scored = score_documents(docs, model).collect()
    actual = sorted(
        (brute_force.rank(r.doc_id), r.n_tokens, r.log_prob) for r in scored
    )
    expected = sorted(
        (
            brute_force.rank(doc_id),
            len(brute_force.split_words(text)),
            reference_scorer(text),
        )
        for doc_id, text in rows
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-5
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in scored)


def test_saved_model_reproduces_scores_and_cannot_be_overwritten(
    spark, model, corpus, tmp_path
):
    model.save(f"{tmp_path}/model")
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    docs = made_up.documents(
        spark, [*corpus[:10], *made_up.make_edge_case_rows(2000, corpus[10][1])]
    )
    assert_same_rows(score_documents(docs, loaded), score_documents(docs, model))


def test_context_distinguishes_rare_and_long_words_with_same_suffix(spark):
    words = [f"{i:04}{'x' * (i % 2) * 100}ing" for i in range(5000)]
    model = train_model(made_up.documents(spark, [*enumerate([" ".join(words)] * 40)]))
    texts = [words[-500:], random.Random(2).sample(words[-500:], 500)]
    scored = score_documents(
        made_up.documents(spark, [*enumerate(map(" ".join, texts))]), model
    )
    ordered_ppl, shuffled_ppl = (
        row.pseudo_perplexity for row in scored.sort("doc_id").collect()
    )
    assert ordered_ppl < 0.9 * shuffled_ppl


def test_every_position_is_a_training_target(spark):
    """Each word has one neighbour, so its embedding updates only if that neighbour is a target."""
    rows = [(doc_id, f"a{doc_id} b{doc_id}") for doc_id in range(500)]
    docs = made_up.documents(spark, rows, 1)
    config_kwargs = {"first_shard_words": 150}
    untrained, trained = (
        train_model(docs, TrainingConfig(epochs=n, **config_kwargs)) for n in (0, 2)
    )
    updated_mask = (trained.weights.embedding != untrained.weights.embedding).any(
        axis=1
    )
    words = pa.array([word for _, text in rows for word in text.split()], pa.binary())
    assert set(np.flatnonzero(updated_mask[:NUM_CODES])) == set(word_codes(words))


def test_training_is_independent_of_partitioning(spark, corpus, monkeypatch):
    monkeypatch.setattr(training, "COPIES_PER_SUM", 3)
    config = TrainingConfig(first_shard_words=5000)
    assert [n_shards for *_, n_shards in training.schedule_rounds(120_000, 5000)] == [
        1,
        8,
        2,
    ]
    baseline_model = train_model(made_up.documents(spark, corpus, 1), config)
    repartitioned_model = train_model(
        made_up.documents(spark, corpus[::-1], 16), config
    )
    np.testing.assert_allclose(
        baseline_model.weights.flat(), repartitioned_model.weights.flat(), atol=1e-5
    )
    assert baseline_model.weights.output.any()


@pytest.mark.whole_job
def test_sample_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, monkeypatch
):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = train_model(docs)
    texts = dict(docs.select("doc_id", "text").collect())
    monkeypatch.setattr(queries, "train_model", lambda _: model)
    results = queries.pseudo_likelihoods(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    reference_scorer = make_reference_scorer(model, list(texts.values()))
    for row in results[::40]:
        assert row.log_prob == pytest.approx(
            reference_scorer(texts[row.doc_id]), rel=1e-5
        )
        assert row.pseudo_perplexity == pytest.approx(
            math.exp(-row.log_prob / row.n_tokens)
        )
    counts = Counter(
        brute_force.split_words(brute_force.lower(" ".join(texts.values())))
    )
    n_words = sum(row.n_tokens for row in results)
    unigram_log_prob = sum(
        count * math.log(count / n_words) for count in counts.values()
    )
    assert n_words == counts.total()
    assert (
        math.exp((unigram_log_prob - sum(row.log_prob for row in results)) / n_words)
        < 0.7
    )


def test_model_trained_on_empty_corpus_predicts_uniform_distribution(spark):
    empty_df = made_up.documents(spark, [])
    model = train_model(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    scored = score_documents(made_up.documents(spark, [(1, "a b")]), model).first()
    assert scored.pseudo_perplexity == pytest.approx(NUM_CODES, rel=1e-4)
