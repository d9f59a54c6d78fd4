"""Principal component analysis (PCA) of standardised features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from farelake.operators.collinearity import compute_cross_products


def with_principal_components(
    standardised_df: DataFrame, features: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add the scores ``pc1``, ``pc2``, ... and each component's explained variance ratio.

    Each component's sign is chosen so that its largest absolute loading is positive, which keeps plots
    from flipping between runs. The ratios are null if all features are constant.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_cross_products(standardised_df, features).matrix
    )
    scores, variance_ratios = {}, {}
    for component in range(1, num_components + 1):
        eigenvector = eigenvectors[:, -component]
        loadings = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        ).tolist()
        scores[f"pc{component}"] = sum(
            col(name) * w for name, w in zip(features, loadings, strict=True)
        )
        variance_ratios[f"pc{component}_variance_share"] = try_divide(
            lit(float(eigenvalues[-component])), lit(float(eigenvalues.sum()))
        )
    return standardised_df.withColumns(scores | variance_ratios)
