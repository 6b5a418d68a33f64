"""Save and load fitted text models for reuse across runs and corpora.

A model is stored as a Parquet table of parameters plus a small JSON metadata file. The metadata is
written last, so a partially written model is never loaded. Nothing is pickled, so loading executes
no code from the files. Pitman-Yor seating arrangements are never collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattsieve.errors import MissingStageError
from wattsieve.llm.bigrams import ShardGrid
from wattsieve.llm.blocks import pack, unpack
from wattsieve.llm.frames import broadcast_model
from wattsieve.llm.kneser_ney import NgramLevel
from wattsieve.llm.language_id import LanguageIdentifier
from wattsieve.llm.network import Network
from wattsieve.llm.pitman_yor import ParentTotals, PitmanYorModel, PitmanYorSettings
from wattsieve.llm.quality_classifier import QualityClassifier
from wattsieve.sources import files

TextModel = LanguageIdentifier | QualityClassifier | PitmanYorModel

METADATA_FILE = "_model.json"
# Models store word and n-gram hashes. Bump this version whenever the hashing changes.
FORMAT_VERSION = 1
WEIGHT_NAMES = ("first", "first_bias", "second", "second_bias")


def _array_table(spark: SparkSession, arrays: Mapping[str, np.ndarray]) -> DataFrame:
    """Build a DataFrame with one row per array. Classifier settings bound the array sizes."""
    columns = {
        "name": list(arrays),
        "shape": pa.array(
            [array.shape for array in arrays.values()], pa.list_(pa.int64())
        ),
        "values": [pack([array.ravel()]) for array in arrays.values()],
    }
    return spark.createDataFrame(pa.table(columns))


def _arrays(table: DataFrame) -> dict[str, np.ndarray]:
    return {
        name: unpack(values)[0].reshape(shape)
        for name, shape, values in table.collect()
    }


def _serialize_identifier(
    spark: SparkSession, model: LanguageIdentifier
) -> tuple[dict, DataFrame]:
    arrays = {
        f"{lang_idx}/{length}/{field}": values
        for lang_idx, levels in enumerate(model.models.value)
        for length, level in enumerate(levels, 1)
        for field, values in level._asdict().items()
    }
    arrays["usual_entropies"] = model.usual_entropies
    # The limit may be infinite, which JSON cannot represent.
    arrays["calibration"] = np.array([model.temperature, model.strangeness_limit])
    return {"languages": model.languages, "order": model.order}, _array_table(
        spark, arrays
    )


def _deserialize_identifier(facts: dict, table: DataFrame) -> LanguageIdentifier:
    arrays = _arrays(table)
    languages = tuple(facts["languages"])
    order = facts["order"]

    def load_level(lang_idx: int, length: int) -> NgramLevel:
        return NgramLevel(
            *(arrays[f"{lang_idx}/{length}/{field}"] for field in NgramLevel._fields)
        )

    lengths = range(1, order + 1)
    models = [
        [load_level(lang_idx, length) for length in lengths]
        for lang_idx in range(len(languages))
    ]
    models_broadcast = broadcast_model(table.sparkSession, models)
    calibration = arrays["usual_entropies"], *arrays["calibration"].tolist()
    return LanguageIdentifier(languages, models_broadcast, order, *calibration)


def _serialize_classifier(
    spark: SparkSession, model: QualityClassifier
) -> tuple[dict, DataFrame]:
    network = model.network
    arrays = {
        "vectors": model.vectors.value,
        "centre": network.centre,
        "scale": network.scale,
    }
    arrays.update(zip(WEIGHT_NAMES, network.weights, strict=True))
    return {"temperature": model.temperature}, _array_table(spark, arrays)


def _deserialize_classifier(facts: dict, table: DataFrame) -> QualityClassifier:
    arrays = _arrays(table)
    network = Network(
        arrays["centre"], arrays["scale"], tuple(arrays[name] for name in WEIGHT_NAMES)
    )
    vectors = broadcast_model(table.sparkSession, arrays["vectors"])
    return QualityClassifier(vectors, network, facts["temperature"])


def _serialize_pitman_yor(
    spark: SparkSession, model: PitmanYorModel
) -> tuple[dict, DataFrame]:
    return {
        "side": model.grid.side,
        "parents": list(map(asdict, model.parents)),
    }, model.blocks


def _deserialize_pitman_yor(facts: dict, table: DataFrame) -> PitmanYorModel:
    parents = tuple(
        ParentTotals(**{**parent, "settings": PitmanYorSettings(**parent["settings"])})
        for parent in facts["parents"]
    )
    return PitmanYorModel(table, ShardGrid(facts["side"]), parents)


_SERIALIZERS = {
    LanguageIdentifier: ("language", _serialize_identifier),
    QualityClassifier: ("quality", _serialize_classifier),
    PitmanYorModel: ("perplexity", _serialize_pitman_yor),
}
_DESERIALIZERS = {
    "language": _deserialize_identifier,
    "quality": _deserialize_classifier,
    "perplexity": _deserialize_pitman_yor,
}


def save_model(spark: SparkSession, model: TextModel, path: str) -> None:
    """Save a fitted model to a new directory. Fails without overwriting if ``path`` exists."""
    kind, serialize = _SERIALIZERS[type(model)]
    metadata, table = serialize(spark, model)
    table.write.parquet(str(path))
    metadata_json = json.dumps(
        {"kind": kind, "format": FORMAT_VERSION, **metadata}, indent=2
    )
    files.write_text(spark, f"{path}/{METADATA_FILE}", metadata_json)


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Load a model written by ``save_model``. Its scores exactly match the original's.

    Raises ``MissingStageError`` if the model is missing, incomplete or of another format version.
    """
    try:
        metadata = json.loads(files.read_text(spark, f"{path}/{METADATA_FILE}") or "")
    except json.JSONDecodeError:
        raise MissingStageError(f"no finished model in {path}; fit one first") from None
    if metadata["format"] != FORMAT_VERSION:
        raise MissingStageError(
            f"the model in {path} isn't of format {FORMAT_VERSION}; fit it again"
        )
    return _DESERIALIZERS[metadata["kind"]](metadata, spark.read.parquet(str(path)))
