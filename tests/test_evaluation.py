"""Forecasts and signals checked against plain computations of what came next."""

from __future__ import annotations

import math
import os

import pytest

from marketbars.operators import model as mdl
from marketbars.plans import model

FEW_TREES = mdl.BoostingParams(trees=2)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "price")
    model.train_price_model(spark, small_dir, path, FEW_TREES).collect()
    return path


@pytest.mark.parametrize("damage", ["no stages", "no metadata text", "stage data is text"])
def test_only_a_missing_or_unreadable_model_is_trained_anew(spark, small_dir, scratch, damage):
    import glob
    import shutil
    path = f"{scratch}/model"
    model.load_or_train(spark, small_dir, path, FEW_TREES)
    if damage == "no stages":
        shutil.rmtree(f"{path}/stages")
    pattern = {"no metadata text": "metadata/part*", "stage data is text": "stages/2_*/data/*/part*"}.get(damage)
    for file in glob.glob(f"{path}/{pattern}") if pattern else []:
        open(file, "w").write("made up for the test")
        os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    fitted = model.load_or_train(spark, small_dir, path, FEW_TREES)
    assert fitted.stages[-1].getNumTrees == FEW_TREES.trees


def test_a_failing_storage_keeps_the_saved_model(spark, small_dir, scratch, monkeypatch):
    path = f"{scratch}/model"
    model.load_or_train(spark, small_dir, path, FEW_TREES)

    def fail(_):
        raise OSError("connection reset, made up for the test")

    monkeypatch.setattr(mdl, "load_model", fail)
    monkeypatch.setattr(model, "_train", lambda *a: pytest.fail("trained again"))
    with pytest.raises(OSError):
        model.load_or_train(spark, small_dir, path, FEW_TREES)
