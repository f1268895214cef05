"""Storing and reloading fitted MLlib models under the shared folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Store a fitted model or pipeline; an existing path is refused unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Reload a stored pipeline (all of its fitted stages) from ``path``."""
    return PipelineModel.load(path)
