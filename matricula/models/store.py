"""Versioned storage for fitted pipelines, alongside the warehouse tables."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel

from matricula.sources import Warehouse
from matricula.sources.folders import Folder
from matricula.sources.warehouse import check_table_name

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_finished"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save a new version of a model, including its preprocessing stages, and return its path."""
    folder = _folder(warehouse, name)
    version = f"{max(map(int, folder.names()), default=0) + 1:06d}"
    model.save(folder.path(version))
    folder.write_text(f"{version}/{_SUCCESS_MARKER}", "")
    logger.info("saved version %s of %s", version, folder.location)
    return folder.path(version)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model version that has a success marker, skipping incomplete saves."""
    folder = _folder(warehouse, name)
    for version in reversed(folder.names()):
        if folder.exists(f"{version}/{_SUCCESS_MARKER}"):
            return PipelineModel.load(folder.path(version))
    raise LookupError(f"there is no saved model {name} in {warehouse.location}")


def _folder(warehouse: Warehouse, name: str) -> Folder:
    check_table_name(name)
    return Folder(warehouse.spark, f"{warehouse.location}/_models/{name}")
