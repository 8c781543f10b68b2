"""Serialize fitted objects as human-readable JSON. Unlike pickle, deserialization cannot execute arbitrary code."""

from __future__ import annotations

from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator

from riskloom.cohorts import Choice, Cohort, Field, Layout
from riskloom.models.base import ConstantModel
from riskloom.models.bundle import Bundle, NoveltyDetector
from riskloom.models.in_context import ContextModel, InContext
from riskloom.models.linear import LinearModel, Logistic, MarginModel, SupportVectors
from riskloom.models.trees import BoostedModel, Boosting, Forest, ForestModel, Trees
from riskloom.novelty.gaussian import Gaussian
from riskloom.operators.designs import Trial
from riskloom.operators.encoding import FeatureRule, Preparation

_SERIALIZABLE_TYPES: dict[str, type] = {}


def register_serializable(*types: type) -> None:
    """Register dataclasses for deserialization. Call this for any custom model class."""
    _SERIALIZABLE_TYPES.update({cls.__name__: cls for cls in types})


register_serializable(Choice, Field, Cohort, Layout, Trial, FeatureRule, Preparation)
register_serializable(Logistic, SupportVectors, Boosting, Forest, InContext)
register_serializable(
    ConstantModel,
    LinearModel,
    MarginModel,
    Trees,
    BoostedModel,
    ForestModel,
    ContextModel,
)
register_serializable(Gaussian, NoveltyDetector, Bundle)


def to_document(value: Any) -> Any:
    if is_dataclass(value):
        members = {field.name: getattr(value, field.name) for field in fields(value)}
        return {"@type": type(value).__name__, **to_document(members)}
    if isinstance(value, Estimator):
        return {
            type(value).__name__: {
                param.name: param_value
                for param, param_value in value.extractParamMap().items()
            }
        }
    if isinstance(value, np.ndarray):
        return {"@array": value.tolist()}
    if isinstance(value, dict):
        return {name: to_document(member) for name, member in value.items()}
    if isinstance(value, (list, tuple)):
        return [to_document(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def from_document(document: Any) -> Any:
    if isinstance(document, list):
        return tuple(map(from_document, document))
    if not isinstance(document, dict):
        return document
    if "@array" in document:
        return np.array(document["@array"])
    members = {
        name: from_document(member)
        for name, member in document.items()
        if name != "@type"
    }
    return (
        _SERIALIZABLE_TYPES[document["@type"]](**members)
        if "@type" in document
        else members
    )
