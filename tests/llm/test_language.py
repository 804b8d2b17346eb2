from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmill.llm.language import LanguageIdentifier, build_codewords
from shelfmill.llm.queries import language_predictions, read_table
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import make_documents_df, prose, with_clashing_columns

# Syllables for seven synthetic languages.
LANGUAGES = {
    f"x{i}": (f"{a}a", f"{b}o", f"i{a}", f"u{b}{a}", "e")
    for i, (a, b) in enumerate(["bc", "df", "gh", "kl", "mn", "жд", "日本"])
}


def predict_languages(spark, examples, texts):
    model = LanguageIdentifier.fit(
        with_clashing_columns(
            create_literal_df(spark, examples, "lang string, text string")
        )
    )
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.predict(col("text"))
    )
    return [prediction for _, prediction in sorted(result_df.collect())]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    rows = (
        language_predictions(spark, sample_dir)
        .join(labelled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    assert all(0 <= row.score <= 1 for row in rows)


def test_multiple_languages_and_edge_cases(spark):
    examples = [
        (lang, prose(50, seed, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(3)
    ]
    examples += [examples[0], (None, "no label"), ("x0", None), ("x1", "")]
    texts = [prose(12, "new", syllables) for syllables in LANGUAGES.values()]
    texts += [prose(300_000, "long", LANGUAGES["x2"]), "zzz", None, "", "12 € ?!"]
    *confident, unseen, null, empty, non_alphabetic = predict_languages(
        spark, examples, texts
    )
    assert [prediction.lang for prediction in confident] == [*LANGUAGES, "x2"]
    assert not any(prediction.ambiguous for prediction in confident)
    assert unseen.ambiguous and unseen.lang in LANGUAGES
    assert null == empty == non_alphabetic == ("und", 0, True)


def test_single_language_and_empty_training_sets(spark):
    assert predict_languages(spark, [("en", "word")], ["other"]) == [("en", 1, False)]
    assert predict_languages(spark, [], ["other"]) == [("und", 0, True)]


def test_breaks_ties_alphabetically(spark):
    assert predict_languages(spark, [("b", "same"), ("a", "same")], ["same"]) == [
        ("a", 0.5, True)
    ]


@pytest.mark.parametrize("count", [4, 5, 6, 20])
def test_decode_corrects_single_bit_errors(count):
    codewords = build_codewords(count)
    assert min((left != right).sum() for left, right in combinations(codewords, 2)) >= 4
    weights = np.full(codewords.shape, 1 / codewords.shape[1])
    model = LanguageIdentifier(tuple(map(str, range(count))), np.zeros(0), weights)
    for error_mask in np.eye(codewords.shape[1]):
        assert model.decode(5 * codewords * (1 - 2 * error_mask))[0].tolist() == list(
            range(count)
        )
