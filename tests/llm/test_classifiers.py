"""Tests for the toxicity classifier chain and quality network, including held-out accuracy.

All data is synthetic: "insults" and "threats" are nonsense words, and low-quality text is corrupted prose.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    table,
)
from tripmart.llm import model_files, quality, toxicity
from tripmart.llm.logistic import minimize

CATEGORIES = ("insult", "threat", "severe")
INSULTS = ["Blorpish", "blorpy", "GNARF"]
THREATS = ["zwackle", "quomp"]


def abusive(seed: int) -> tuple[str, int, int, int]:
    """Generate a text with its insult, threat and severe (both) labels."""
    rng = random.Random(seed)
    words = random_text(seed, rng.randint(10, 200)).split()
    has_insult, has_threat = (int(rng.random() < 0.3) for _ in range(2))
    for word in rng.choices(INSULTS, k=2 * has_insult) + rng.choices(
        THREATS, k=2 * has_threat
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words), has_insult, has_threat, has_insult * has_threat


def graded(seed: int) -> tuple[str, int]:
    """Generate clean prose (label 1), or one of three corruptions after a clean line (label 0)."""
    words = random_text(seed, 40 + seed % 100).split()
    corrupted = ["!! ".join(words).upper(), " | ".join(words), "$$$ ".join(words)]
    variant = seed % 7
    return (
        (f"{random_text(-seed, 8)}\n{corrupted[variant]}", 0)
        if variant < len(corrupted)
        else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ClassifierChain:
    rows = [(seed, *abusive(seed)) for seed in (0, *range(600))]
    rows += [
        (600, None, 0, 0, 0),
        (601, "unlabelled", None, 1, 1),
        (None, "no id", 1, 1, 1),
    ]
    train_df = table(
        spark, rows, "doc_id bigint, text string, insult int, threat int, severe int"
    )
    return toxicity.train_chain(train_df, train_df, CATEGORIES)


@pytest.fixture(scope="module")
def network(spark) -> quality.Network:
    rows = [(seed, *graded(seed)) for seed in range(200)] + [
        (200, None, 0),
        (201, "any", None),
    ]
    train_df = table(spark, rows, "doc_id bigint, text string, quality int")
    return quality.train_network(train_df, train_df, steps=120)


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        return 1 + scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert minimize(objective, np.zeros(8), tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-4
    )


def test_chain_predicts_all_categories_on_held_out_data(chain):
    texts, *labels = zip(*map(abusive, range(1000, 1400)))
    is_correct = (chain.predict(pa.array(texts)) > 0.5) == np.transpose(labels)
    assert is_correct.mean(0).min() >= 0.99


def test_chain_uses_earlier_probabilities_as_features(chain):
    assert [len(link.earlier) for link in chain.links] == [1, 2, 3]
    assert (chain.links[-1].earlier[:2] > 0).all()


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    # With feature selection disabled, the first model overfits its random labels.
    monkeypatch.setattr(toxicity, "MIN_EVIDENCE", 0)
    fit, calls = toxicity.fit_logistic, []
    monkeypatch.setattr(
        toxicity, "fit_logistic", lambda *args: calls.append(args) or fit(*args)
    )
    labels = random.Random(5).choices([0, 1], k=300)
    rows = [
        (i, f"{random_text(i, 30)} own{i}", label, label)
        for i, label in enumerate(labels)
    ]
    train_df = table(spark, rows, "doc_id bigint, text string, first int, second int")
    model = toxicity.train_chain(train_df, train_df, ["first", "second"])
    in_sample_probs = model.predict(pa.array([row[1] for row in rows]))[:, 0]
    _, out_of_fold_probs, targets, _ = calls[-1]
    assert np.mean((in_sample_probs > 0.5) == labels) > 0.9
    assert np.mean((out_of_fold_probs[:, 0] > 0.5) == targets) < 0.65


def test_drops_only_rejected_categories_even_at_end_of_long_text(spark, chain):
    rows = [*edge_case_documents(), (20, "a blorpy, gnarf!")]
    docs = documents(spark, [*rows, (21, random_text(1, 100_000) + " zwackle quomp")])
    filtered = toxicity.drop_toxic(docs, chain, ["threat"])
    assert filtered.columns == docs.columns and collect_sorted(
        filtered, "doc_id", "text"
    ) == sort_rows(rows)
    scored = collect_sorted(
        toxicity.score_toxicity(docs, chain, CATEGORIES), "doc_id", "rejected"
    )
    assert len(scored) == len(rows) + 1
    assert [doc_id for doc_id, rejected in scored if rejected] == [20, 21]


def test_network_predicts_quality_on_held_out_data(network):
    texts, labels = zip(*map(graded, range(1000, 1300)))
    assert np.mean((network.predict(pa.array(texts)) >= 0.5) == labels) >= 0.99


def test_network_scores_full_text_regardless_of_length(network):
    clean, (corrupted, _) = random_text(1, 2000), graded(7)
    texts = pa.array([clean + corrupted * 3000, corrupted + clean * 60])
    assert (network.predict(texts) >= 0.5).tolist() == [False, True]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in quality.Network.untrained(rng)]
    network = quality.Network(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([random_text(1, 60), "", "né"])
    targets = np.array([1.0, 0.0, 0.3])

    def loss(name: str, delta: np.ndarray) -> float:
        scores = network._replace(**{name: getattr(network, name) + delta}).predict(
            texts
        )
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in network.gradient(texts, targets)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert finite_difference == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_edge_case_scores_depend_only_on_text(spark, network):
    expected = [
        (doc_id, network.predict(pa.array([text or ""]))[0])
        for doc_id, text in edge_case_documents()
    ]
    scored = collect_sorted(
        quality.score_quality(documents(spark, edge_case_documents()), network)
    )
    assert scored == [
        (doc_id, pytest.approx(score)) for doc_id, score in sort_rows(expected)
    ]


def test_empty_labels_reject_nothing(spark):
    docs = documents(spark, [(1, "text")])
    labels = table(spark, [], "doc_id bigint, quality int")
    assert collect_sorted(
        quality.score_quality(docs, quality.train_network(docs, labels))
    ) == [(1, 0.5)]
    untrained = toxicity.train_chain(docs, labels, ["quality"])
    assert collect_sorted(toxicity.score_toxicity(docs, untrained, ["quality"])) == [
        (1, False, 0.5)
    ]


def test_save_and_load_preserves_predictions(spark, chain, network, out):
    texts = pa.array([abusive(seed)[0] for seed in range(20)] + ["", None])
    model_files.save_chain(spark, chain, f"{out}/chain.json")
    model_files.save_network(spark, network, f"{out}/network.json")
    loaded_chain = model_files.load_chain(spark, f"{out}/chain.json")
    loaded_network = model_files.load_network(spark, f"{out}/network.json")
    assert loaded_chain.categories == CATEGORIES
    assert np.array_equal(loaded_chain.predict(texts), chain.predict(texts))
    assert np.array_equal(loaded_network.predict(texts), network.predict(texts))
    with pytest.raises(FileExistsError):
        model_files.save_network(spark, network, f"{out}/chain.json")
    with pytest.raises(ValueError, match="holds no quality_network"):
        model_files.load_network(spark, f"{out}/chain.json")
