from itertools import product
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from halfstar.llm import deobfuscation, queries
from halfstar.llm.corpus import read_table
from halfstar.llm.logistic import LogisticObjective
from halfstar.llm.toxicity import fit_toxicity, deobfuscate_texts, score_toxicity
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support import data_dir

# Synthetic test data: benign words, mild insults, and obfuscated variants of those insults.
BENIGN_WORDS = "the good weather will soon turn and we meet at a little cafe near my school".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "s t u p i d": "stupid",
    "L.O.S.E.R": "loser",
    "looooser": "loser",
    "w0rthl3$$": "worthless",
    "5tuuup!d": "stupid",
    "id*ot": "idiot",
    f"l{'o' * 200}ser": "loser",
}


def make_message(seed, insults=(), n=30):
    words = [*Random(seed).choices(BENIGN_WORDS, k=n), *insults]
    return " ".join(Random(seed).sample(words, len(words)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_message(n, Random(n).choices(INSULTS, k=2 * (n % 4 == 0))))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (-5, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(documents(spark, rows)), labels(spark, label_rows), 300
    )


def test_deobfuscation_restores_insults_and_only_lowercases_plain_text(spark, model):
    plain_text = "We meet soon, at school! Call 555-0100 (4.0) near-my cafe."
    rows = list(
        enumerate([plain_text, *(f"the {word}, and" for word in OBFUSCATED_INSULTS)])
    )
    restored = (
        deobfuscate_texts(documents(spark, rows), model.characters)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        plain_text.lower(),
        *(f"the {word}, and" for word in OBFUSCATED_INSULTS.values()),
    ]
    assert [row.restored_text for row in restored] == expected


@pytest.mark.parametrize(
    "token", ["1d1ot", "g00d", "a.t-1", "5o*on", "meeet!|", "5choo1mate5"]
)
def test_viterbi_finds_minimum_cost_path(model, token):
    model_costs, (arc_outputs, arc_costs) = (
        model.characters.costs(),
        deobfuscation.build_lattice(token + "\n"),
    )

    def decode_path(path):
        return "".join(
            chr(arc_outputs[step]) for step in enumerate(path) if arc_outputs[step] >= 0
        )

    def compute_path_cost(path):
        total = sum(arc_costs[step] for step in enumerate(path))
        state = 0
        for symbol in (c.isalpha() and ord(c) - 96 for c in decode_path(path)):
            ngram = state * deobfuscation.N_SYMBOLS + symbol
            total = total + model_costs[ngram]
            state = symbol and ngram % deobfuscation.N_SYMBOLS**3
        return total

    best_path = min(
        product(*(np.flatnonzero(np.isfinite(arcs)) for arcs in arc_costs)),
        key=compute_path_cost,
    )
    assert (
        deobfuscation.viterbi_decode(["x", token, "l0nger"], model_costs)[1]
        == decode_path(best_path)[:-1]
    )


def test_long_obfuscated_words_are_restored_without_splitting(spark):
    words = ["stupid" * 17, "stupid" * 500]
    character_model = deobfuscation.fit_character_model(
        documents(spark, list(enumerate(words)))
    )
    obfuscated = [" ".join(words[0]), words[1].replace("s", "5").replace("i", "!")]
    assert deobfuscation.Deobfuscator(character_model).restore(obfuscated) == words


@pytest.mark.parametrize("seed", range(20))
def test_no_feasible_coordinate_step_reduces_logistic_loss(seed):
    rng = np.random.default_rng(seed)
    features = rng.poisson(0.2, (300, 15)).repeat(2, axis=1) * rng.lognormal(size=30)
    is_toxic = features @ rng.normal(size=30) + rng.normal(size=300) * (seed % 3) > 0.5
    objective = LogisticObjective(
        *features.nonzero(), features[features > 0], is_toxic, 30, 0.2
    )
    solution = objective.solve(1e-3)
    perturbed = [solution + step for step in np.vstack([np.eye(31), -np.eye(31)]) / 50]
    assert solution[:-1].min() == 0
    assert all(
        objective.loss(solution) < objective.loss(p)
        for p in perturbed
        if p[:-1].min() >= 0
    )


def test_obfuscated_insults_and_insults_in_long_texts_score_high(spark, model):
    texts = [
        f"{make_message(n)} the {word} and {word}"
        for n, word in enumerate(OBFUSCATED_INSULTS)
    ]
    texts.append(make_message(1, n=50_000) + " stupid idiot")
    scored = score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    assert min(row.score for row in scored) >= 0.7


def test_edge_case_rows_score_low(spark, model):
    rows = make_edge_case_rows() + [(1, "| " * 200_000)]
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score < 0.7 for row in scored)
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


def test_model_without_training_data_predicts_probability_one_half(spark):
    untrained = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "1d10t")]), untrained).first().score == 0.5
    )


@pytest.fixture(scope="module")
def sample(spark):
    """Return the model fitted on the largest sample dataset and its scored, labelled documents."""
    folder, models = data_dir("sf0.1"), []

    def fit_and_capture(*tables):
        models.append(fit_toxicity(*tables))
        return models[0]

    with patch.object(queries.toxicity, "fit_toxicity", fit_and_capture):
        scored_df = queries.toxicity_scores(spark, folder)
    for name in ("labels", "documents"):
        scored_df = scored_df.join(read_table(spark, folder, name), "doc_id")
    return models[0], scored_df.toPandas().sort_values("doc_id")


def test_held_out_precision_and_recall(sample):
    rows = sample[1].query("held_out")
    assert rows.toxic[rows.predicted == 1].mean() >= 0.95
    assert rows.predicted[rows.toxic == 1].mean() >= 0.8


def test_long_texts_are_flagged_only_with_a_toxic_passage(spark, sample):
    model, rows = sample
    benign = rows.query("held_out & toxic == 0 & score < 0.1")
    toxic = rows.query("score > 0.999")
    texts = []
    for seed in range(6):
        words = " ".join(benign.text.sample(frac=1, random_state=seed)).split()[
            :100_000
        ]
        assert len(words) == 100_000
        with_toxic_passage = [*words[:70_000], toxic.text.iloc[seed], *words[70_000:]]
        texts += [" ".join(words), " ".join(with_toxic_passage)]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)[
        "doc_id", "score"
    ]
    assert [row.score >= 0.7 for row in sorted(scored_df.collect())] == [
        False,
        True,
    ] * 6
