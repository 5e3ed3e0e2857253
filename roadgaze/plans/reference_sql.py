"""DuckDB reference SQL for queries whose result can be stated in SQL.

Each file in ``sql/`` computes one query's result over the Parquet tables registered as views
under their table names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> SQL file computing the same rows.
SQL_FILES = {
    "accuracy": "accuracy_per_file.sql",
    "per_class_precision_recall": "precision_recall.sql",
    "embedding_pixels": "embedding_pixels.sql",
    "embedding_nb_accuracy": "embedding_nb_accuracy.sql",
    "ordered_split": "ordered_split.sql",
    "class_balance": "class_balance.sql",
    "pixel_position_stats": "pixel_position_stats.sql",
    "naive_bayes_job": "naive_bayes_job.sql",
    "photo_shape_profile": "photo_shape_profile.sql",
    "collection_class_balance": "collection_class_balance.sql",
    "class_mean_image": "class_mean_image.sql",
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: (SQL_DIR / file).read_text() for name, file in SQL_FILES.items()}
