"""Save/load round-trip tests for search indexes and whitening transforms."""

import numpy as np
import pytest

from funnelcast.errors import MissingInputError, SettingsError
from funnelcast.llm.lexical_search import build_search_index, search
from funnelcast.llm.max_sketches import IndexSettings
from funnelcast.llm.saving import (
    load_search_index,
    load_whitening,
    save_search_index,
    save_whitening,
)
from funnelcast.llm.whitening import Whitening


@pytest.mark.parametrize(
    "texts", [["red fox", "red red hen", None, "blue fox fox jumps", "red fox"], []]
)
def test_loaded_index_returns_same_results(spark, frame, tmp_path, texts):
    docs = frame("doc_id bigint, text string", enumerate(texts))
    queries = frame("query_id int, text string", [(1, "fox")])
    index = build_search_index(docs, settings=IndexSettings(saturation=12, n_hashes=2))
    save_search_index(spark, index, str(tmp_path))
    loaded = load_search_index(spark, str(tmp_path))
    actual, expected = (
        sorted(search(search_index, queries).collect())
        for search_index in (loaded, index)
    )
    assert actual == expected and len(actual) == sum(
        "fox" in (text or "") for text in texts
    )
    assert (loaded.n_docs, loaded.settings) == (index.n_docs, index.settings)


@pytest.mark.parametrize(("size", "count"), [(40, 25), (3, 0), (0, 0)])
def test_whitening_round_trip_is_exact(spark, tmp_path, size, count):
    rng = np.random.default_rng(0)
    whitening = Whitening(
        7,
        rng.normal(size=size),
        rng.normal(size=(size, count)),
        rng.random(count),
        1 / 3,
    )
    save_whitening(spark, whitening, str(tmp_path))
    for name, value in vars(load_whitening(spark, str(tmp_path))).items():
        np.testing.assert_array_equal(value, getattr(whitening, name), strict=True)


def test_load_and_save_reject_partially_written_directory(spark, tmp_path):
    (tmp_path / "axes").mkdir()
    with pytest.raises(MissingInputError, match="manifest"):
        load_whitening(spark, str(tmp_path))
    with pytest.raises(SettingsError, match="not empty"):
        save_whitening(
            spark,
            Whitening(1, np.zeros(1), np.ones((1, 1)), np.ones(1), 1.0),
            str(tmp_path),
        )
