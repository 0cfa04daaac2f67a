import pytest
from starloom.llm.corpus import read_table
from starloom.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from starloom.llm.model_files import load_model, save_model
from starloom.llm.quality import QualityModel, score_quality, train_quality_model
from tests.support import get_data_folder, collect_sorted_rows

DATA_FOLDER = get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, DATA_FOLDER, "documents")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def test_quality_model_round_trip_preserves_scores(spark, documents, path):
    model = train_quality_model(documents, read_table(spark, DATA_FOLDER, "labels"))
    save_model(spark, model, path)
    loaded_model = load_model(spark, QualityModel, path)
    assert collect_sorted_rows(
        score_quality(documents, loaded_model)
    ) == collect_sorted_rows(score_quality(documents, model))


def test_language_model_round_trip_preserves_predictions(spark, documents, path):
    model = train_language_model(documents, steps=20)
    save_model(spark, model, path)
    predictions_df = identify_language(
        documents, load_model(spark, LanguageModel, path)
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        identify_language(documents, model)
    )
