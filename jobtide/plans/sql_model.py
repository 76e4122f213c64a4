"""SQL models: every ``.sql`` file in a folder becomes a table of the same name.

Files run in name order. Table names reach the SQL through named parameters
used with ``IDENTIFIER(:name)``, and values through plain named parameters,
so nothing is spliced into the text. Each model is registered as a temporary
view under its name once built, so later files can select from earlier ones,
and is written with :func:`jobtide.operators.loading.create_table_as`, which
replaces the table's earlier content.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.loading import create_table_as
from jobtide.sources.warehouse import Warehouse

MODELS_DIR = Path(__file__).with_name("models")
_ORDER_PREFIX = re.compile(r"^\d+_")


def model_name(path: Path) -> str:
    """Table name of a model file: its stem without a leading ``NN_`` order prefix."""
    return _ORDER_PREFIX.sub("", path.stem)


def model_files(folder: str | Path = MODELS_DIR) -> list[Path]:
    return sorted(Path(folder).glob("*.sql"))


def build_models(spark: SparkSession, wh: Warehouse, views: dict[str, DataFrame],
                 args: dict, folder: str | Path = MODELS_DIR) -> DataFrame:
    """Build every model in ``folder``; returns one row per model with its row count.

    ``views`` are registered as temporary views under their keys, and
    ``args`` are bound as named parameters (table names for ``IDENTIFIER``
    and plain values alike).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    built = []
    for path in model_files(folder):
        name = model_name(path)
        query = spark.sql(path.read_text(), args=args)
        create_table_as(wh, name, query)
        table = wh.read(name)
        table.createOrReplaceTempView(name)
        built.append((name, table.count()))
    return spark.createDataFrame(built, "model string, num_rows bigint")
