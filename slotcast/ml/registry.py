"""Model registry that tracks training runs, their saved models and a single ``champion`` alias."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from slotcast.sources.versioned import VersionedTable

_RUNS_SCHEMA = (
    "model_version bigint, cutoff timestamp, n_train bigint, n_test bigint, precision double,"
    " recall double, f1 double, roc_auc double, pr_auc double, baseline_precision double,"
    " baseline_recall double, baseline_f1 double, trained_at timestamp, parameters string,"
    " trees int, model_folder string, test_fraction double, beats_baseline boolean,"
    " promoted boolean"
)
_METRIC_NAMES = ("precision", "recall", "f1")
