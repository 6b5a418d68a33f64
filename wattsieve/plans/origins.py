"""Fingerprints of each stage's inputs, so stored tables are reused only while up to date."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from wattsieve import __version__
from wattsieve.settings import RunSettings
from wattsieve.sources.readings import fingerprint_files


def compute_fingerprint(*dependencies) -> str:
    """Hash the library version together with the files and parameters a table depends on."""
    return hashlib.sha256(repr((__version__, dependencies)).encode()).hexdigest()


def compute_stage_fingerprints(
    spark: SparkSession, input_path: str, settings: RunSettings
) -> dict[str, str]:
    """Return the fingerprints for validation and each stage of the main pipeline."""
    source = (
        fingerprint_files(spark, input_path),
        settings.date_format,
        settings.multi_line,
    )
    fingerprints = {
        "validation": compute_fingerprint(source, settings.gate),
        "rolling": compute_fingerprint(source, settings.rolling),
        "stl": compute_fingerprint(source, settings.stl),
    }
    fingerprints["hybrid"] = compute_fingerprint(
        fingerprints["rolling"], fingerprints["stl"], settings.hybrid_quantile
    )
    fingerprints["incidents"] = compute_fingerprint(
        fingerprints["hybrid"], settings.gap_days
    )
    fingerprints["meter_risk"] = fingerprints["ranking"] = compute_fingerprint(
        fingerprints["incidents"], settings.weights
    )
    return fingerprints
