"""Adding newly landed lines to the finished model, load by load."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.clean import clean_staging
from roadlens.operators.model import LINES
from roadlens.plans.build import clean_parts
from roadlens.plans.store import Model, ModelStore


def extend_model(spark: SparkSession, lines: DataFrame, root: str, load: str) -> Model:
    """The newest finished model below ``root`` with ``lines`` added, as a new version.

    Only the new lines and the written tables are read. Every row of a table keeps the number of lines behind
    it, so a line that is sent again adds no row, and a station's office can change. A violation raises
    ``ModelValidationError`` and leaves the previous version in use. ``load`` names these lines: a load that
    was finished before isn't added again. The first load builds the model.
    """
    store = ModelStore(spark, root)
    name = hashlib.sha1(load.encode()).hexdigest()
    done = store.latest(name)
    if done is not None:
        return store.load(done)
    newest = store.latest()
    if newest is None:
        return store.build(clean_parts(lines), name)
    return store.update(store.load(newest), clean_staging(lines).withColumn(LINES, F.lit(1)), name)
