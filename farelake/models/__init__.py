"""Models for feature scaling, segmentation, PCA, and repurchase and route prediction."""
