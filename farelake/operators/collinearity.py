"""Variance inflation factors (VIF).

A single scan computes the cross-product (Gram) matrix of the features. That matrix is sufficient to
regress any feature on any others, so even iterative elimination reads the data only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, when

from farelake.functions.numeric import bin_label
from farelake.functions.statistics import has_multiple_values
from farelake.operators.correlations import to_double_array, explode_pair_values
from farelake.sources.tables import create_literal_df

# Status labels and their inclusive upper VIF bounds.
VIF_LIMIT = 10.0
VIF_STATUSES = {"OK": 5.0, "Atenção": VIF_LIMIT, "Remover": float("inf")}

# Larger VIFs are floating-point noise from a perfect fit. VIFs within the relative tolerance of the maximum are ties.
LARGEST_FINITE_VIF = 1e9
TIE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CrossProducts:
    """Cross-product matrix of the features, computed over rows where none of them is null."""

    features: tuple[str, ...]
    row_count: int
    matrix: np.ndarray

    def inflation_factors(self, features: Sequence[str]) -> dict[str, float | None]:
        """Return the VIF of each feature against the rest of ``features``, or None for an all-zero feature."""
        norms = np.sqrt(np.diag(self.matrix))
        nonzero = [
            index
            for index, name in enumerate(self.features)
            if name in features and norms[index] > 0
        ]
        cosines = self.matrix[np.ix_(nonzero, nonzero)] / np.outer(
            norms[nonzero], norms[nonzero]
        )
        # The VIFs are the diagonal of the inverse matrix. Clipping the eigenvalues ensures that
        # perfect collinearity inflates only the features involved.
        eigenvalues, eigenvectors = np.linalg.eigh(cosines)
        vifs = (eigenvectors**2 / np.maximum(eigenvalues, np.finfo(float).eps)).sum(
            axis=1
        )
        vifs[vifs > LARGEST_FINITE_VIF] = np.inf
        vif_by_feature = {
            self.features[index]: float(vif)
            for index, vif in zip(nonzero, vifs, strict=True)
        }
        return {name: vif_by_feature.get(name) for name in features}


def compute_cross_products(
    df: DataFrame, features: Sequence[str], centred: bool = False
) -> CrossProducts:
    """Compute the cross-product matrix of the features, mean-centring them if ``centred``."""
    features = tuple(features)
    pairs = list(combinations_with_replacement(features, 2))
    if centred:
        product = when(
            has_multiple_values("x") & has_multiple_values("y"),
            covar_pop("x", "y") * F.count("*"),
        ).otherwise(0.0)
    else:
        product = F.sum(col("x") * col("y"))
    values_df = explode_pair_values(
        df.dropna(subset=features), to_double_array(features), features, pairs
    )
    pair_sums = (
        values_df.groupBy("pair")
        .agg(F.count("*").alias("rows"), product.alias("product"))
        .collect()
    )
    matrix = np.zeros((len(features), len(features)))
    for row in pair_sums:
        i, j = (features.index(name) for name in pairs[row.pair])
        matrix[i, j] = matrix[j, i] = row.product
    return CrossProducts(features, pair_sums[0].rows if pair_sums else 0, matrix)


def vif_report(
    df: DataFrame, features: Sequence[str], centred: bool = False
) -> DataFrame:
    """Return each feature's ``vif`` and ``status``. The regressions include an intercept only if ``centred``."""
    products = compute_cross_products(df, features, centred)
    rows = [
        (name, products.row_count, vif)
        for name, vif in products.inflation_factors(features).items()
    ]
    report_df = create_literal_df(
        df.sparkSession, rows, "feature string, row_count bigint, vif double"
    )
    return report_df.withColumn(
        "status", bin_label(col("vif"), above=0, upper_edges=VIF_STATUSES)
    )


def vif_elimination(
    df: DataFrame,
    features: Sequence[str],
    limit: float = VIF_LIMIT,
    centred: bool = False,
) -> DataFrame:
    """Iteratively drop the feature with the highest VIF until no VIF exceeds ``limit``.

    Ties drop the alphabetically first feature. Dropped features report their VIF at the time of removal.
    """
    products = compute_cross_products(df, features, centred)
    remaining, dropped_rows = list(features), []
    for iteration in count(1):
        vifs = products.inflation_factors(remaining)
        non_null_vifs = {name: vif for name, vif in vifs.items() if vif is not None}
        max_vif = max(non_null_vifs.values(), default=0.0)
        if max_vif <= limit:
            break
        feature_to_drop = min(
            name
            for name, vif in non_null_vifs.items()
            if vif >= max_vif * (1 - TIE_TOLERANCE)
        )
        dropped_rows.append(
            (feature_to_drop, False, iteration, non_null_vifs[feature_to_drop])
        )
        remaining.remove(feature_to_drop)
    retained_rows = [(name, True, None, vif) for name, vif in vifs.items()]
    return create_literal_df(
        df.sparkSession,
        dropped_rows + retained_rows,
        "feature string, kept boolean, dropped_round int, vif double",
    )
