import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import language_model
from halfstar.llm.language_model import (
    LanguageModel,
    ModelShape,
    fit_language_model,
    tokenise,
)
from halfstar.llm.maxent import PRIOR_VISITS, RATE, MaxEnt, order_by_context_similarity
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)

SMALL_SHAPE = ModelShape(digits=2, hash_bits=10)


def generate_markov_words(seed, n=60):
    """Generate synthetic words from a 40-word Markov chain with two successors per word."""
    rng, word = Random(seed), seed % 40
    return [f"w{(word := (7 * word + rng.choice([1, 2])) % 40)}" for _ in range(n)]


ROWS = [(n, " ".join(generate_markov_words(n))) for n in range(2000, 5000)]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_random_model(seed=0):
    rng = np.random.default_rng(seed)
    model = MaxEnt.untrained(rng.dirichlet(np.ones(256)), 3)
    model.weights[:] = rng.normal(size=model.weights.shape) / 2
    return model


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(tokenise(documents(spark, ROWS, 6)), SMALL_SHAPE)


@pytest.mark.parametrize("history", [[], [7], [255, 0, 0, 31]])
def test_next_symbol_probabilities_sum_to_one(history):
    symbols = np.ravel([[*history, symbol] for symbol in range(256)])
    log_probs = make_random_model().log_probabilities(
        symbols, np.full(256, len(history) + 1)
    )
    assert np.exp(log_probs.reshape(256, -1)[:, -1]).sum() == pytest.approx(1, abs=1e-5)


def test_training_step_follows_log_probability_gradient():
    initial = make_random_model()
    symbols = np.array([3, 3, 200, 3, 3, 17, 3])
    lengths = np.array([6, 1])
    trained = initial.copy()
    trained.learn(symbols, lengths)
    gradient = trained.change_since(initial)[:, :-1] / RATE
    for seed in range(1, 4):
        step, perturbed = make_random_model(seed).weights / 100, [
            initial.copy(),
            initial.copy(),
        ]
        perturbed[0].weights[:] += step
        perturbed[1].weights[:] -= step
        log_prob_plus, log_prob_minus = (
            model.log_probabilities(symbols, lengths).sum() for model in perturbed
        )
        assert (log_prob_plus - log_prob_minus) / 2 == pytest.approx(
            (gradient * step).sum(), abs=1e-4
        )


def test_merge_sums_rare_row_updates_and_averages_frequent_row_updates():
    initial = MaxEnt.untrained(np.full(256, 1 / 256), 1)
    updated = initial.copy()
    updated.weights[:2], updated.visits[:2] = 1, (
        PRIOR_VISITS / 1000,
        PRIOR_VISITS * 1000,
    )
    merged = initial.changed_by(3 * updated.change_since(initial))
    np.testing.assert_allclose(merged.weights[:3, 0], [3, 1, 0], atol=0.01)


def test_skip_gram_feature_predicts_across_random_symbol():
    symbols = np.random.default_rng(0).integers(128, size=(40_000, 3))
    symbols[:, 2] = 128 + symbols[:, 0] % 8 * 16
    model = MaxEnt.untrained(np.full(256, 1 / 256), 14)
    lengths = np.full(len(symbols), 3)
    held_out = symbols[:, 1] == 5
    model.learn(symbols[~held_out].ravel(), lengths[~held_out])
    assert model.log_probabilities(symbols.ravel(), lengths)[2::3][
        held_out
    ].mean() > math.log(0.5)


def test_symbols_with_same_contexts_share_classes():
    rng = np.random.default_rng(0)
    groups = rng.permutation(64) % 2
    order = order_by_context_similarity(
        rng.poisson(20, (64, 8)) * (np.arange(8) % 2 == groups[:, None])
    )
    assert sorted(order) == list(range(64))
    assert sorted(groups[order].reshape(4, 16).sum(axis=1)) == [0, 0, 16, 16]


def test_counts_and_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(language_model, "COMMON_ONE_IN", 30_000)
    rows = ROWS[:100] + make_edge_case_rows()
    blocks = tokenise(
        with_clashing_columns(documents(spark, rows)), F.col("doc_id") % 4 != 0
    )
    scored = fit_language_model(blocks, SMALL_SHAPE).score(blocks).collect()

    is_train = {row: row[0] is not None and row[0] % 4 != 0 for row in rows}
    counts = Counter(token for row in rows if is_train[row] for token in tokens(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for row in rows:
        token_counts = [counts[token] for token in tokens(row[1])]
        base_score = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        expected.append(
            (
                row[0],
                is_train[row],
                len(token_counts),
                len(token_counts) - token_counts.count(0),
                base_score,
            )
        )
    for actual_row, expected_row in zip(
        sort_rows(scored), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == (
            *expected_row[:4],
            pytest.approx(expected_row[4], 1e-9),
        )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_perplexity_is_near_optimal_for_held_out_text_and_high_for_shuffled_text(
    spark, model
):
    rows = [(n, " ".join(generate_markov_words(n))) for n in range(1000, 1020)]
    rows += [
        (-n, " ".join(Random(n).sample(generate_markov_words(n), 60)))
        for n in range(1000, 1020)
    ]
    scored = model.score(
        tokenise(documents(spark, [*rows, (1, rows[0][1].upper())]))
    ).toPandas()
    scored = scored.set_index("doc_id")
    assert 2 < scored.perplexity[scored.index > 0].mean() < 3
    assert scored.perplexity[scored.index < 0].min() > 40
    assert scored.score[1] == pytest.approx(scored.score[1000])


def test_save_and_load_preserve_scores_and_total_probability_is_below_one(
    spark, model, tmp_path
):
    model.save(str(tmp_path))
    texts = ["", *(f"w{a} w{b}" for a in range(41) for b in range(41))]
    blocks = tokenise(documents(spark, list(enumerate(texts))))
    scored = model.score(blocks).collect()
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert sorted(loaded.score(blocks).collect()) == sorted(scored)
    assert 0 < sum(10**row.score for row in scored) < 1


def test_empty_table(spark):
    blocks = tokenise(documents(spark, []))
    untrained = fit_language_model(blocks, SMALL_SHAPE)
    assert untrained.score(blocks).collect() == []
    (row,) = untrained.score(tokenise(documents(spark, [(1, "a b")]))).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(256)
