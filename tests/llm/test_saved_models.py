import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.language_id import WINDOW_BYTES, fit_network
from clickloom.llm.quality import describe, fit_factorization_machine
from clickloom.llm.saved_models import load_classifier, save_classifier
from clickloom.llm.toxicity import HASH_BITS, ToxicityModel
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows


def toxicity_model():
    ngrams = np.arange(0, 2**HASH_BITS, 100)
    return ToxicityModel(
        ngrams, *np.random.default_rng(0).random((2, len(ngrams))), bias=-1 / 3
    )


def quality_model():
    doc_features = describe(
        pa.array([generate_text(i, 12) for i in range(4)]),
        pa.array([[i] for i in range(4)]),
    )
    return fit_factorization_machine(
        doc_features, np.array([0, 1, 1, 0]), rank=2, steps=2, seed=0
    )


def language_model():
    windows = np.random.default_rng(0).integers(
        256, size=(2, WINDOW_BYTES), dtype=np.uint8
    )
    return fit_network(
        windows, np.arange(2), ["north", "süd"], filters=4, steps=2, seed=0
    )


@pytest.mark.parametrize(
    ("build", "method"),
    [(toxicity_model, "score"), (quality_model, "score"), (language_model, "identify")],
)
def test_save_load_round_trip_preserves_scores(spark, texts, tmp_path, build, method):
    model = build()
    path = f"{tmp_path}/models/classifier.json"
    save_classifier(spark, model, path)
    docs = texts(
        enumerate([None, generate_text(1, 200), generate_text(2, 300, "east")])
    )
    original_scores, loaded_scores = (
        collect_sorted_rows(docs.select("doc_id", getattr(classifier, method)("text")))
        for classifier in (model, load_classifier(spark, path))
    )
    assert (
        original_scores == loaded_scores
        and original_scores[1][1] != original_scores[2][1]
    )


def test_non_classifier_files_are_not_overwritten_or_loaded(spark, tmp_path):
    unrelated_file = tmp_path / "report.json"
    unrelated_file.write_text("{}")
    with pytest.raises(FileExistsError):
        save_classifier(spark, language_model(), str(unrelated_file))
    with pytest.raises(ValueError, match="no classifier"):
        load_classifier(spark, str(unrelated_file))
    assert unrelated_file.read_text() == "{}"
