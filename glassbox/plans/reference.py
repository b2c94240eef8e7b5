"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``.sql`` file in ``sql/`` is named for what it computes; some are a
shared prelude of common table expressions (valid wage rows and their
split, each person's latest labelled version, complete toy pattern sets)
that a query's own file continues. The statements run on DuckDB over the
same tables registered as views under their table names, and the tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Which prelude of shared common table expressions each statement continues.
_PRELUDES = {
    "wage_holdout_split": "wage_valid_split",
    "wage_repeated_kfold": "wage_valid_split",
    "wage_histogram": "wage_valid_split",
    "wage_box_stats_by_occupation": "wage_valid_split",
    "load_wage_survey": "wage_valid_split",
    "bit_tree_nodes": "complete_bit_patterns",
    "correlated_bits_shap_study": "complete_bit_patterns",
    "census_repeated_stratified_kfold": "census_labelled_latest",
    "census_standard_scale": "census_labelled_latest",
    "wage_pairwise_regression": "wage_valid_split",
    "wage_one_hot_encode": ("wage_valid_split", "wage_train_vocabulary"),
    "wage_feature_names": ("wage_valid_split", "wage_train_vocabulary"),
    "passenger_stratified_split": "passenger_split",
    "passenger_mean_impute": "passenger_split",
    "passenger_ordinal_encode": "passenger_split",
    "wage_feature_spread": ("wage_valid_split", "wage_train_vocabulary"),
    "bit_tree_shap_interventional": "complete_bit_patterns",
}

QUERIES_WITH_SQL = [
    "wage_holdout_split",
    "wage_repeated_kfold",
    "wage_histogram",
    "wage_box_stats_by_occupation",
    "load_wage_survey",
    "expand_bit_patterns",
    "bit_tree_nodes",
    "correlated_bits_shap_study",
    "series_rescale_report",
    "order_features",
    "census_catalog_projection",
    "census_repeated_stratified_kfold",
    "load_passenger_manifest",
    "passenger_stratified_split",
    "flower_joint_distribution",
    "census_standard_scale",
    "wage_pairwise_regression",
    "wage_one_hot_encode",
    "wage_feature_names",
    "passenger_mean_impute",
    "passenger_ordinal_encode",
    "wage_feature_spread",
    "bit_tree_shap_interventional",
]


def reference_sql(name: str) -> str:
    """The DuckDB statement that computes job ``name``."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    preludes = _PRELUDES.get(name)
    if preludes is None:
        return body
    if isinstance(preludes, str):
        preludes = (preludes,)
    parts = [
        "\n".join(line for line in (_SQL_DIR / f"{prelude}.sql").read_text().splitlines() if not line.startswith("--"))
        for prelude in preludes
    ]
    return "WITH " + "\n".join(parts) + "\n" + body
