import numpy as np
import pyarrow as pa
import pytest

from shelfmill.llm.network import TwoLayerNetwork
from shelfmill.llm.quality import QualityClassifier
from shelfmill.llm.queries import quality_scores, read_table
from shelfmill.llm.word_vectors import WordVectors
from shelfmill.llm.words import WHITE_SPACE, split_words
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import make_documents_df, prose, with_clashing_columns


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, quality int")
    )


def junk(words, seed):
    """Generate deliberately corrupted synthetic text."""
    return prose(words, seed).upper().replace(" ", "#! ")


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    rows = (
        scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    baseline_accuracy = np.mean([row.quality for row in rows])
    assert np.mean([row.predicted == row.quality for row in rows]) > max(
        0.9, baseline_accuracy
    )


def test_document_and_label_edge_cases(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(60, doc_id)) for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    rows += [rows[0], (None, "no id"), (90, None), (91, "")]
    labels += [labels[0], (None, 1), (1, None), (2, 7), (90, 0), (999, 1)]
    classifier = QualityClassifier.fit(
        make_documents_df(spark, rows), make_labels_df(spark, labels), most_examples=70
    )
    texts = [
        None,
        "",
        " \n",
        junk(40, "new"),
        prose(40, "new"),
        prose(40, "new"),
        prose(300_000, "long"),
    ]
    scores_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    scores = [score for _, score in sorted(scores_df.collect())]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] < 0.1 and min(scores[4:]) > 0.9
    assert scores[4] == scores[5]


def test_empty_training_set_yields_neutral_score(spark):
    classifier = QualityClassifier.fit(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        make_documents_df(spark, [(1, "text")])
        .select(classifier.score("text"))
        .first()[0]
        == 0.5
    )


def test_words_with_same_neighbours_have_same_context_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "BUY pills NOW!!"]
    contexts = WordVectors.fit(
        make_documents_df(spark, enumerate(texts)), "text"
    ).contexts
    hashes = split_words(pa.array(["cat dog pills"]), WHITE_SPACE).vocabulary_hashes()
    cat, dog, pills = contexts[hashes % len(contexts)]
    assert cat @ dog == pytest.approx(1) and cat @ pills < 0.8


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(5)
    inputs = rng.choice([-1, 1], (4000, 2)).astype(np.float32)
    true_labels = inputs[:, 0] == inputs[:, 1]
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.2)).astype(int)
    probabilities = TwoLayerNetwork.fit(inputs, noisy_labels).probabilities(inputs)
    assert probabilities == pytest.approx(np.where(true_labels, 0.8, 0.2), abs=0.05)
